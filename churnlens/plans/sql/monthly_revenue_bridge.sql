-- uses: clean_subscribers, subscriber_history
-- Each month's opening and closing state of every subscriber, looked up in the history.
WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', c.changed_at) AS DATE) AS month
    FROM subscriber_changes c
    JOIN (SELECT subscriber_id, min(valid_from) AS extracted_at FROM subscriber_history GROUP BY 1) b
      ON b.subscriber_id = c.subscriber_id AND c.changed_at > b.extracted_at
    WHERE c.field IN ('churn', 'contract', 'monthly_charges', 'internet_service', 'payment_method', 'online_security', 'streaming_tv', 'streaming_movies')
      AND (c.field <> 'monthly_charges' OR coalesce(trim(c.new_value), '') = ''
           OR regexp_full_match(trim(c.new_value), '[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)'))
), versions AS (
    SELECT subscriber_id, CASE WHEN row_number() OVER w > 1 THEN valid_from ELSE '-infinity' END AS valid_from,
        coalesce(valid_to, 'infinity') AS valid_to, churn IS NOT DISTINCT FROM 'Yes' AS gone, coalesce(monthly_charges, 0) AS charge
    FROM subscriber_history
    WINDOW w AS (PARTITION BY subscriber_id ORDER BY valid_from)
), ends AS (
    SELECT m.month, a.gone AS gone_before, a.charge AS was, z.gone, z.charge AS now
    FROM months m
    JOIN versions a ON a.valid_from < m.month AND a.valid_to >= m.month
    JOIN versions z ON z.subscriber_id = a.subscriber_id
      AND z.valid_from < m.month + INTERVAL 1 MONTH AND z.valid_to >= m.month + INTERVAL 1 MONTH
)
SELECT month,
    CAST(coalesce(sum(was) FILTER (WHERE NOT gone_before), 0) AS DECIMAL(18, 2)) AS opening_revenue,
    CAST(coalesce(sum(was) FILTER (WHERE NOT gone_before AND gone), 0) AS DECIMAL(18, 2)) AS lost,
    CAST(coalesce(sum(now) FILTER (WHERE gone_before AND NOT gone), 0) AS DECIMAL(18, 2)) AS regained,
    CAST(coalesce(sum(now - was) FILTER (WHERE NOT gone_before AND NOT gone AND now > was), 0) AS DECIMAL(18, 2)) AS increases,
    CAST(coalesce(sum(was - now) FILTER (WHERE NOT gone_before AND NOT gone AND now < was), 0) AS DECIMAL(18, 2)) AS decreases,
    CAST(coalesce(sum(now) FILTER (WHERE NOT gone), 0) AS DECIMAL(18, 2)) AS closing_revenue
FROM ends
GROUP BY month
ORDER BY month
