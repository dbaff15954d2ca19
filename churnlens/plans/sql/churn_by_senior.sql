-- uses: clean_subscribers
-- Churn rate per senior-citizen flag; only 0 is labelled Non-Senior.
SELECT
    senior_citizen,
    CASE WHEN senior_citizen = 0 THEN 'Non-Senior' ELSE 'Senior' END AS senior_status,
    customers,
    churned,
    CAST(CAST((20000 * churned + customers) // (2 * customers) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS churn_rate
FROM (
    SELECT
        senior_citizen,
        CAST(count(*) AS BIGINT) AS customers,
        CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
    FROM clean_subscribers
    GROUP BY senior_citizen
)
ORDER BY churn_rate DESC, senior_citizen ASC NULLS FIRST
