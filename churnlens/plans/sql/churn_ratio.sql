-- uses: clean_subscribers
-- Churned customers per hundred unchurned customers; NULL when none is unchurned.
SELECT
    CASE WHEN customers - churned > 0
         THEN CAST(CAST((20000 * churned + (customers - churned)) // (2 * (customers - churned)) AS HUGEINT) * 0.01 AS DECIMAL(18, 2))
    END AS churn_ratio
FROM (
    SELECT
        CAST(count(*) AS BIGINT) AS customers,
        CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
    FROM clean_subscribers
)
