-- uses: clean_subscribers
-- Churn and lost monthly revenue per billing account, with each account's share of all losses.
WITH g AS (
    SELECT
        account_id,
        CAST(count(*) AS BIGINT) AS subscribers,
        CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned,
        CAST(COALESCE(sum(CASE WHEN churn = 'Yes' THEN monthly_charges END), 0) * 100 AS HUGEINT) AS cents
    FROM clean_subscribers
    GROUP BY account_id
), t AS (
    SELECT *, sum(cents) OVER () AS all_cents FROM g
)
SELECT
    account_id, subscribers, churned,
    CAST(CAST((20000 * churned + subscribers) // (2 * subscribers) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS churn_rate,
    CAST(cents * 0.01 AS DECIMAL(18, 2)) AS monthly_revenue_lost,
    CASE WHEN all_cents <> 0 THEN CAST(sign(cents) * sign(all_cents) * ((20000 * abs(cents) + abs(all_cents)) // (2 * abs(all_cents))) * 0.01 AS DECIMAL(18, 2)) END AS pct_of_revenue_lost
FROM t
