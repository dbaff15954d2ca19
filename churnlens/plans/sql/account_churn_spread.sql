-- uses: clean_subscribers, subscriber_history
-- Each watched line's time within 30 days after another departure of its account.
WITH people AS (
    SELECT subscriber_id, min(valid_from) AS since, min(valid_from) FILTER (WHERE churn = 'Yes') AS left_at
    FROM subscriber_history GROUP BY subscriber_id HAVING arg_min(coalesce(churn, ''), valid_from) <> 'Yes'
), accounts AS (
    SELECT subscriber_id, account_id FROM clean_subscribers
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY extracted_at DESC, churn DESC NULLS LAST, contract DESC NULLS LAST, monthly_charges DESC NULLS LAST, internet_service DESC NULLS LAST, payment_method DESC NULLS LAST, online_security DESC NULLS LAST, streaming_tv DESC NULLS LAST, streaming_movies DESC NULLS LAST, tenure_segment DESC NULLS LAST, account_id DESC NULLS LAST) = 1
), final AS (
    SELECT max(c.changed_at) AS at
    FROM subscriber_changes c JOIN (SELECT subscriber_id, min(valid_from) AS since FROM subscriber_history GROUP BY subscriber_id) b
        ON b.subscriber_id = c.subscriber_id AND c.changed_at > b.since
    WHERE c.field IN ('churn', 'contract', 'monthly_charges', 'internet_service', 'payment_method', 'online_security', 'streaming_tv', 'streaming_movies')
      AND (c.field <> 'monthly_charges' OR coalesce(trim(c.new_value), '') = ''
           OR regexp_full_match(trim(c.new_value), '[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)'))
), lines AS (
    SELECT account_id, epoch_us(since) AS since, epoch_us(left_at) AS left_at, coalesce(epoch_us(left_at), epoch_us(final.at)) AS until,
        count(*) OVER (PARTITION BY account_id) AS n
    FROM people JOIN accounts USING (subscriber_id) CROSS JOIN final
    WHERE account_id IS NOT NULL
), departures AS (
    SELECT account_id, left_at AS at, least(left_at + 2592000000000, coalesce(lead(left_at) OVER (PARTITION BY account_id ORDER BY left_at), 9e18)) AS done
    FROM (SELECT DISTINCT account_id, left_at FROM lines WHERE left_at IS NOT NULL)
), times AS (
    SELECT l.account_id, l.n, l.until - l.since AS whole, l.left_at IS NOT NULL AS gone,
        coalesce(sum(greatest(0, least(l.until, d.done) - greatest(l.since, d.at))) FILTER (WHERE d.at IS NOT NULL), 0) AS exposed,
        coalesce(bool_or(l.left_at > d.at AND l.left_at <= d.at + 2592000000000), false) AS gone_exposed
    FROM (SELECT row_number() OVER () AS i, * FROM lines WHERE n > 1 AND until > since) l
    LEFT JOIN departures d ON d.account_id = l.account_id AND d.at < l.until AND d.done > l.since
    GROUP BY l.i, l.account_id, l.n, l.until, l.since, l.left_at
), states AS (
    SELECT n, true AS exposed, exposed AS time, (gone AND gone_exposed)::INT AS departures FROM times
    UNION ALL SELECT n, false, whole - exposed, (gone AND NOT gone_exposed)::INT FROM times
)
SELECT CASE WHEN n >= 1000 THEN '1000+' WHEN n >= 10 THEN '10-999' WHEN n >= 4 THEN '4-9' ELSE n::VARCHAR END AS size_band,
    exposed, sum(time) / 86400000000 AS subscriber_days, CAST(sum(departures) AS BIGINT) AS departures,
    1000 * sum(departures) / (sum(time) / 86400000000) AS departures_per_1000_days
FROM states GROUP BY 1, 2 HAVING sum(time) > 0
