-- Subscribers delivered more than once: copies, distinct versions, first and last export.
WITH v AS (
    SELECT subscriber_extract.*, count(*) AS n
    FROM subscriber_extract
    GROUP BY ALL
)
SELECT
    subscriber_id,
    CAST(sum(n) AS BIGINT) AS copies,
    CAST(count(*) AS BIGINT) AS versions,
    min(extracted_at) AS first_extracted_at,
    max(extracted_at) AS last_extracted_at,
    count(*) > 1 AS conflicting
FROM v
GROUP BY subscriber_id
HAVING sum(n) > 1
