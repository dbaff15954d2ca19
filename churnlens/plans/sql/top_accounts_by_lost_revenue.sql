-- uses: revenue_at_risk_by_account
-- The twenty billing accounts losing the most monthly revenue to churn.
SELECT
    CAST(row_number() OVER (ORDER BY monthly_revenue_lost DESC, account_id ASC) AS INTEGER) AS rank,
    account_id, subscribers, churned, monthly_revenue_lost
FROM revenue_at_risk_by_account
WHERE account_id IS NOT NULL
ORDER BY rank
LIMIT 20
