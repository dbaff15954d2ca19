-- Churn events (field churn, value yes in any case) per UTC month of changed_at; copies count once.
WITH e AS (
    SELECT DISTINCT
        change_id, subscriber_id,
        CAST(date_trunc('month', CAST(timezone('UTC', changed_at) AS DATE)) AS DATE) AS month
    FROM subscriber_changes
    WHERE field = 'churn' AND lower(trim(new_value)) = 'yes'
)
SELECT
    month,
    CAST(count(DISTINCT change_id) AS BIGINT) AS churn_events,
    CAST(count(DISTINCT subscriber_id) AS BIGINT) AS subscribers
FROM e
GROUP BY month
ORDER BY month
