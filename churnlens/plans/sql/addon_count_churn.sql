-- uses: clean_subscribers
-- Churn rate by how many of the six add-on services a customer holds.
SELECT
    addons, customers, churned,
    CAST(CAST((20000 * churned + customers) // (2 * customers) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS churn_rate
FROM (
    SELECT
        CAST((CASE WHEN online_security = 'Yes' THEN 1 ELSE 0 END)
             + (CASE WHEN online_backup = 'Yes' THEN 1 ELSE 0 END)
             + (CASE WHEN device_protection = 'Yes' THEN 1 ELSE 0 END)
             + (CASE WHEN tech_support = 'Yes' THEN 1 ELSE 0 END)
             + (CASE WHEN streaming_tv = 'Yes' THEN 1 ELSE 0 END)
             + (CASE WHEN streaming_movies = 'Yes' THEN 1 ELSE 0 END) AS INTEGER) AS addons,
        CAST(count(*) AS BIGINT) AS customers,
        CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
    FROM clean_subscribers
    GROUP BY 1
)
ORDER BY addons
