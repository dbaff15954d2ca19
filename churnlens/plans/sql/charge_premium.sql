-- uses: clean_subscribers
-- Each outcome's share of customers and how far its rounded mean charge lies above the lowest.
WITH g AS (
    SELECT
        churn,
        CAST(count(*) AS BIGINT) AS customers,
        CAST(sum(monthly_charges) * 100 AS HUGEINT) AS cents,
        count(monthly_charges) AS charge_n
    FROM clean_subscribers
    GROUP BY churn
), m AS (
    SELECT
        *,
        sum(customers) OVER () AS all_rows,
        CASE WHEN charge_n > 0 THEN sign(cents) * ((2 * abs(cents) + charge_n) // (2 * charge_n)) END AS mean_cents
    FROM g
), t AS (
    SELECT *, min(mean_cents) OVER () AS lowest FROM m
)
SELECT
    churn,
    CASE WHEN churn = 'Yes' THEN 'Churned' ELSE 'Retained' END AS churn_status,
    customers,
    CAST(CAST((20000 * customers + all_rows) // (2 * all_rows) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS pct_of_customers,
    CAST(mean_cents * 0.01 AS DECIMAL(18, 2)) AS avg_monthly_charges,
    CASE WHEN lowest <> 0 AND mean_cents IS NOT NULL
         THEN CAST(sign(mean_cents - lowest) * sign(lowest) * ((20000 * abs(mean_cents - lowest) + abs(lowest)) // (2 * abs(lowest))) * 0.01 AS DECIMAL(18, 2))
    END AS pct_above_lowest
FROM t
ORDER BY churn_status DESC, churn ASC NULLS FIRST
