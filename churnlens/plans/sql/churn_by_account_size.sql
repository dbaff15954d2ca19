-- uses: clean_subscribers
-- Churn rate by how many distinct subscriber lines share a billing account.
WITH acc AS (
    SELECT
        account_id,
        count(DISTINCT subscriber_id) AS size,
        count(*) AS n,
        sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS c
    FROM clean_subscribers
    GROUP BY account_id
), b AS (
    SELECT
        CASE
            WHEN account_id IS NULL THEN 'none'
            WHEN size = 1 THEN '1'
            WHEN size = 2 THEN '2'
            WHEN size = 3 THEN '3'
            WHEN size <= 9 THEN '4-9'
            WHEN size <= 999 THEN '10-999'
            ELSE '1000+'
        END AS size_band,
        account_id, n, c
    FROM acc
), s AS (
    SELECT
        size_band,
        CAST(count(account_id) AS BIGINT) AS accounts,
        CAST(sum(n) AS BIGINT) AS subscribers,
        CAST(sum(c) AS BIGINT) AS churned
    FROM b
    GROUP BY size_band
)
SELECT
    size_band, accounts, subscribers, churned,
    CAST(CAST((20000 * churned + subscribers) // (2 * subscribers) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS churn_rate
FROM s
ORDER BY CASE size_band WHEN '1' THEN 0 WHEN '2' THEN 1 WHEN '3' THEN 2 WHEN '4-9' THEN 3 WHEN '10-999' THEN 4 WHEN '1000+' THEN 5 ELSE 6 END
