-- uses: clean_subscribers
-- Churn rate and lost monthly revenue per monthly-charge band of 20.
SELECT
    band_from, customers, churned,
    CAST(CAST((20000 * churned + customers) // (2 * customers) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS churn_rate,
    monthly_revenue_lost
FROM (
    SELECT
        CAST(floor(CAST(monthly_charges * 100 AS BIGINT) / 2000.0) * 20 AS DECIMAL(12, 2)) AS band_from,
        CAST(count(*) AS BIGINT) AS customers,
        CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned,
        CAST(COALESCE(sum(CASE WHEN churn = 'Yes' THEN monthly_charges END), 0) AS DECIMAL(18, 2)) AS monthly_revenue_lost
    FROM clean_subscribers
    GROUP BY 1
)
ORDER BY band_from ASC NULLS FIRST
