-- Delivered rows and distinct subscribers per UTC export day; days after the first are late.
WITH d AS (
    SELECT
        CAST(timezone('UTC', extracted_at) AS DATE) AS extract_date,
        CAST(count(*) AS BIGINT) AS n,
        CAST(count(DISTINCT subscriber_id) AS BIGINT) AS subscribers
    FROM subscriber_extract
    GROUP BY 1
)
SELECT extract_date, n AS "rows", subscribers, extract_date > min(extract_date) OVER () AS late
FROM d
ORDER BY extract_date
