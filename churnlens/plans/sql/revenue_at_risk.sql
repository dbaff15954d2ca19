-- uses: clean_subscribers
-- Revenue lost to churn by contract and tenure band, as shares of all lost revenue.
WITH g AS (
    SELECT
        contract, tenure_segment,
        CAST(count(*) AS BIGINT) AS churned,
        CAST(sum(monthly_charges) * 100 AS HUGEINT) AS cents,
        count(monthly_charges) AS charge_n
    FROM clean_subscribers
    WHERE churn = 'Yes'
    GROUP BY contract, tenure_segment
), t AS (
    SELECT *, sum(cents) OVER () AS all_cents FROM g
)
SELECT
    contract,
    tenure_segment,
    churned,
    CAST(cents * 0.01 AS DECIMAL(18, 2)) AS monthly_revenue_lost,
    CASE WHEN all_cents <> 0 THEN CAST(sign(cents) * sign(all_cents) * ((20000 * abs(cents) + abs(all_cents)) // (2 * abs(all_cents))) * 0.01 AS DECIMAL(18, 2)) END AS pct_of_revenue_lost,
    CASE WHEN charge_n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + charge_n) // (2 * charge_n)) * 0.01 AS DECIMAL(18, 2)) END AS avg_monthly_charges
FROM t
ORDER BY pct_of_revenue_lost DESC NULLS LAST, contract ASC NULLS FIRST, tenure_segment ASC NULLS FIRST
