-- uses: clean_subscribers, merge_subscriber_changes
-- On the current state: churned against retained: mean, total and annualized monthly charges, share of revenue.
WITH g AS (
    SELECT
        churn,
        CAST(count(*) AS BIGINT) AS customers,
        CAST(sum(monthly_charges) * 100 AS HUGEINT) AS cents,
        count(monthly_charges) AS charge_n
    FROM merge_subscriber_changes
    GROUP BY churn
), t AS (
    SELECT *, sum(cents) OVER () AS all_cents FROM g
)
SELECT
    churn,
    CASE WHEN churn = 'Yes' THEN 'Churned' ELSE 'Retained' END AS churn_status,
    customers,
    CASE WHEN charge_n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + charge_n) // (2 * charge_n)) * 0.01 AS DECIMAL(18, 2)) END AS avg_monthly_charges,
    CAST(cents * 0.01 AS DECIMAL(18, 2)) AS total_monthly_charges,
    CAST(cents * 12 * 0.01 AS DECIMAL(18, 2)) AS annualized_charges,
    CASE WHEN all_cents <> 0 THEN CAST(sign(cents) * sign(all_cents) * ((20000 * abs(cents) + abs(all_cents)) // (2 * abs(all_cents))) * 0.01 AS DECIMAL(18, 2)) END AS pct_of_revenue
FROM t
