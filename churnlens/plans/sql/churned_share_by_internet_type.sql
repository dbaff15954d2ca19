-- uses: clean_subscribers
-- Per internet type: churn rate and its share of all churned customers and of all lost revenue.
WITH g AS (
    SELECT
        internet_service,
        CAST(count(*) AS BIGINT) AS customers,
        CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned,
        CAST(COALESCE(sum(CASE WHEN churn = 'Yes' THEN monthly_charges END), 0) * 100 AS HUGEINT) AS cents
    FROM clean_subscribers
    GROUP BY internet_service
), t AS (
    SELECT *, sum(churned) OVER () AS all_churned, sum(cents) OVER () AS all_cents FROM g
)
SELECT
    internet_service, customers, churned,
    CAST(CAST((20000 * churned + customers) // (2 * customers) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS churn_rate,
    CASE WHEN all_churned > 0 THEN CAST(CAST((20000 * churned + all_churned) // (2 * all_churned) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) END AS pct_of_churned,
    CAST(cents * 0.01 AS DECIMAL(18, 2)) AS monthly_revenue_lost,
    CASE WHEN all_cents <> 0 THEN CAST(sign(cents) * sign(all_cents) * ((20000 * abs(cents) + abs(all_cents)) // (2 * abs(all_cents))) * 0.01 AS DECIMAL(18, 2)) END AS pct_of_revenue_lost
FROM t
ORDER BY pct_of_churned DESC NULLS LAST, internet_service ASC NULLS FIRST
