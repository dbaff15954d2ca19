-- uses: clean_subscribers
-- Customers, churned customers and churn rate, rounded half up in whole hundredths.
SELECT
    customers,
    churned,
    CASE WHEN customers > 0
         THEN CAST(CAST((20000 * churned + customers) // (2 * customers) AS HUGEINT) * 0.01 AS DECIMAL(18, 2))
    END AS churn_rate
FROM (
    SELECT
        CAST(count(*) AS BIGINT) AS customers,
        CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
    FROM clean_subscribers
)
