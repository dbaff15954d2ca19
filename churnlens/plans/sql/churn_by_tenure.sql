-- uses: clean_subscribers
-- Churn rate per tenure band, rows with no band first, then the bands in order.
SELECT
    tenure_segment,
    customers,
    churned,
    CAST(CAST((20000 * churned + customers) // (2 * customers) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS churn_rate
FROM (
    SELECT
        tenure_segment,
        CAST(count(*) AS BIGINT) AS customers,
        CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
    FROM clean_subscribers
    GROUP BY tenure_segment
)
ORDER BY CASE
    WHEN tenure_segment IS NULL THEN 0
    WHEN tenure_segment = 'New (Less than 1 year)' THEN 1
    WHEN tenure_segment = 'Established (1 - 2 years)' THEN 2
    WHEN tenure_segment = 'Loyal (2 - 4 years)' THEN 3
    WHEN tenure_segment = 'Champion (Greater than 4 years)' THEN 4
END
