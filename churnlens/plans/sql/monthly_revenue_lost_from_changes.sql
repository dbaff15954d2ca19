-- uses: clean_subscribers, subscriber_history
-- Versions in which a subscriber turned to churned, priced at that version's charge.
SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month, count(*) AS churn_events,
    CAST(sum(monthly_charges) AS DECIMAL(18, 2)) AS monthly_revenue_lost
FROM (
    SELECT *, lag(churn) OVER w AS was, row_number() OVER w AS nth
    FROM subscriber_history
    WINDOW w AS (PARTITION BY subscriber_id ORDER BY valid_from)
)
WHERE nth > 1 AND churn = 'Yes' AND was IS DISTINCT FROM 'Yes'
GROUP BY 1
ORDER BY month
