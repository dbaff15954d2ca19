-- uses: clean_subscribers, subscriber_history
-- First against current version of subscribers who had not left at the snapshot.
SELECT charge_rose, customers, churned,
    CAST(CAST((20000 * churned + customers) // (2 * customers) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS churn_rate
FROM (
    SELECT coalesce(z.monthly_charges > a.monthly_charges, false) AS charge_rose, count(*) AS customers,
        count(*) FILTER (WHERE z.churn = 'Yes') AS churned
    FROM (SELECT * FROM subscriber_history QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY valid_from) = 1) a
    JOIN subscriber_history z ON z.subscriber_id = a.subscriber_id AND z.is_current
    WHERE a.churn IS DISTINCT FROM 'Yes'
    GROUP BY 1
)
ORDER BY charge_rose
