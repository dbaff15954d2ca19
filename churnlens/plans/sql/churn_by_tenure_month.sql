-- uses: clean_subscribers
-- Customers and churn rate per whole month of tenure; NULL or negative tenure its own group.
SELECT
    tenure_month, customers, churned,
    CAST(CAST((20000 * churned + customers) // (2 * customers) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS churn_rate
FROM (
    SELECT
        CASE WHEN tenure >= 0 THEN CAST(floor(tenure) AS INTEGER) END AS tenure_month,
        CAST(count(*) AS BIGINT) AS customers,
        CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
    FROM clean_subscribers
    GROUP BY 1
)
ORDER BY tenure_month ASC NULLS FIRST
