-- uses: clean_subscribers
-- Churn rate per payment_method value, highest first.
SELECT
    payment_method,
    customers,
    churned,
    CAST(CAST((20000 * churned + customers) // (2 * customers) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS churn_rate
FROM (
    SELECT
        payment_method,
        CAST(count(*) AS BIGINT) AS customers,
        CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
    FROM clean_subscribers
    GROUP BY payment_method
)
ORDER BY churn_rate DESC, payment_method ASC NULLS FIRST
