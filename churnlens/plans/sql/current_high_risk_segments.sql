-- uses: clean_subscribers, merge_subscriber_changes
-- On the current state: lost revenue by contract, tenure band and internet type as shares of ALL lost revenue,
-- then only month-to-month customers with internet.
WITH g AS (
    SELECT
        contract, tenure_segment, internet_service,
        CAST(count(*) AS BIGINT) AS churned,
        CAST(sum(monthly_charges) * 100 AS HUGEINT) AS cents,
        count(monthly_charges) AS charge_n
    FROM merge_subscriber_changes
    WHERE churn = 'Yes'
    GROUP BY contract, tenure_segment, internet_service
), t AS (
    SELECT *, sum(cents) OVER () AS all_cents FROM g
)
SELECT
    contract,
    tenure_segment,
    internet_service,
    churned,
    CAST(cents * 0.01 AS DECIMAL(18, 2)) AS monthly_revenue_lost,
    CASE WHEN all_cents <> 0 THEN CAST(sign(cents) * sign(all_cents) * ((20000 * abs(cents) + abs(all_cents)) // (2 * abs(all_cents))) * 0.01 AS DECIMAL(18, 2)) END AS pct_of_revenue_lost,
    CASE WHEN charge_n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + charge_n) // (2 * charge_n)) * 0.01 AS DECIMAL(18, 2)) END AS avg_monthly_charges
FROM t
WHERE contract = 'Month-to-month' AND internet_service <> 'No'
ORDER BY pct_of_revenue_lost DESC NULLS LAST, contract ASC NULLS FIRST, tenure_segment ASC NULLS FIRST, internet_service ASC NULLS FIRST
