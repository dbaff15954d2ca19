-- uses: clean_subscribers, subscriber_history
-- Every sequence of every watched subscriber's changes, completed where its steps first occur in order.
WITH RECURSIVE starts AS (
    SELECT subscriber_id, min(valid_from) AS since, min(valid_from) FILTER (WHERE churn = 'Yes') AS left_at,
        arg_min(coalesce(churn, ''), valid_from) AS was, arg_min(struct_pack(c := monthly_charges), valid_from).c AS charge
    FROM subscriber_history GROUP BY subscriber_id
), ch AS (
    SELECT DISTINCT c.subscriber_id, c.change_id, c.field, c.changed_at AS moment, NULLIF(trim(c.new_value), '') AS v,
        s.charge AS first_charge, s.left_at, s.was
    FROM subscriber_changes c JOIN starts s ON s.subscriber_id = c.subscriber_id AND c.changed_at > s.since
    WHERE c.field IN ('churn', 'contract', 'monthly_charges', 'internet_service', 'payment_method', 'online_security', 'streaming_tv', 'streaming_movies')
      AND (c.field <> 'monthly_charges' OR coalesce(trim(c.new_value), '') = ''
           OR regexp_full_match(trim(c.new_value), '[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)'))
), people AS (
    SELECT subscriber_id, since, left_at, coalesce(left_at, (SELECT max(moment) FROM ch)) AS until FROM starts WHERE was <> 'Yes'
), priced AS (
    SELECT *, CASE WHEN field = 'monthly_charges' THEN CAST(v AS DECIMAL(12, 2)) END AS charge,
        row_number() OVER w AS k, lag(CASE WHEN field = 'monthly_charges' THEN CAST(v AS DECIMAL(12, 2)) END) OVER w AS before
    FROM ch WHERE field <> 'churn' AND was <> 'Yes'
    WINDOW w AS (PARTITION BY subscriber_id, field ORDER BY moment, change_id)
), named AS (
    SELECT subscriber_id, change_id, moment, CASE
            WHEN field <> 'monthly_charges' THEN field || '=' || v
            WHEN charge > CASE WHEN k = 1 THEN first_charge ELSE before END THEN 'monthly_charges=up'
            WHEN charge < CASE WHEN k = 1 THEN first_charge ELSE before END THEN 'monthly_charges=down' END AS step
    FROM priced WHERE left_at IS NULL OR moment < left_at
), steps AS (
    SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY moment, change_id) AS nth FROM named WHERE step IS NOT NULL
), spaced AS (
    SELECT *, coalesce(lag(nth) OVER (PARTITION BY subscriber_id, step ORDER BY nth), 0) AS same_before FROM steps
), done AS (
    SELECT subscriber_id, '' AS path, 0::BIGINT AS nth, since AS moment FROM people
    UNION ALL
    SELECT d.subscriber_id, CASE WHEN d.path = '' THEN s.step ELSE d.path || ' > ' || s.step END, s.nth, s.moment
    FROM done d JOIN spaced s ON s.subscriber_id = d.subscriber_id AND s.nth > d.nth AND s.same_before <= d.nth
)
SELECT path, count(*) FILTER (WHERE left_at IS NOT NULL) AS leavers, count(*) AS subscribers,
    1000 * count(*) FILTER (WHERE left_at IS NOT NULL) / NULLIF(sum(greatest(0, epoch_us(until) - epoch_us(moment))) / 86400000000, 0) AS leavers_per_1000_days
FROM done JOIN people USING (subscriber_id)
GROUP BY path
HAVING count(*) FILTER (WHERE left_at IS NOT NULL) >= greatest(2, 0.0001 * (SELECT count(left_at) FROM people))
