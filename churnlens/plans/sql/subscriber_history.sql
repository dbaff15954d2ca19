-- uses: clean_subscribers
-- Each subscriber's versions: base row, then the state after every change, repeats folded.
WITH base AS (
    SELECT subscriber_id, extracted_at, churn, contract, monthly_charges, internet_service, payment_method, online_security, streaming_tv, streaming_movies
    FROM clean_subscribers
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY extracted_at DESC, churn DESC NULLS LAST, contract DESC NULLS LAST, monthly_charges DESC NULLS LAST, internet_service DESC NULLS LAST, payment_method DESC NULLS LAST, online_security DESC NULLS LAST, streaming_tv DESC NULLS LAST, streaming_movies DESC NULLS LAST) = 1
), facts AS (
    SELECT * FROM (SELECT subscriber_id, extracted_at AS moment, 0 AS change_id, churn, contract, CAST(monthly_charges AS VARCHAR) AS monthly_charges, internet_service, payment_method, online_security, streaming_tv, streaming_movies FROM base)
    UNPIVOT INCLUDE NULLS (v FOR field IN (churn, contract, monthly_charges, internet_service, payment_method, online_security, streaming_tv, streaming_movies))
), ch AS (
    SELECT c.subscriber_id, c.changed_at AS moment, c.change_id, c.field,
        CASE WHEN c.field = 'churn' AND lower(trim(c.new_value)) = 'yes' THEN 'Yes'
             WHEN c.field = 'churn' AND lower(trim(c.new_value)) = 'no' THEN 'No'
             ELSE NULLIF(trim(c.new_value), '') END AS v
    FROM subscriber_changes c
    JOIN base b ON c.subscriber_id = b.subscriber_id AND c.changed_at > b.extracted_at
    WHERE c.field IN (SELECT DISTINCT field FROM facts)
      AND (c.field <> 'monthly_charges' OR coalesce(trim(c.new_value), '') = ''
           OR regexp_full_match(trim(c.new_value), '[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)'))
), known AS (
    SELECT * FROM facts UNION ALL BY NAME SELECT * FROM ch
), times AS (
    SELECT DISTINCT subscriber_id, moment FROM known
), state AS (
    SELECT t.subscriber_id, t.moment, k.field, arg_max(struct_pack(v := k.v), (k.moment, k.change_id)).v AS v
    FROM times t JOIN known k ON k.subscriber_id = t.subscriber_id AND k.moment <= t.moment
    GROUP BY ALL
), wide AS (
    SELECT subscriber_id, moment,
        max(v) FILTER (WHERE field = 'churn') AS churn,
        max(v) FILTER (WHERE field = 'contract') AS contract,
        CAST(max(v) FILTER (WHERE field = 'monthly_charges') AS DECIMAL(12, 2)) AS monthly_charges,
        max(v) FILTER (WHERE field = 'internet_service') AS internet_service,
        max(v) FILTER (WHERE field = 'payment_method') AS payment_method,
        max(v) FILTER (WHERE field = 'online_security') AS online_security,
        max(v) FILTER (WHERE field = 'streaming_tv') AS streaming_tv,
        max(v) FILTER (WHERE field = 'streaming_movies') AS streaming_movies
    FROM state GROUP BY subscriber_id, moment
), begins AS (
    SELECT *, (churn, contract, monthly_charges, internet_service, payment_method, online_security, streaming_tv, streaming_movies) AS s
    FROM wide
    WINDOW w AS (PARTITION BY subscriber_id ORDER BY moment)
    QUALIFY lag(moment) OVER w IS NULL OR s IS DISTINCT FROM lag(s) OVER w
)
SELECT subscriber_id, moment AS valid_from, lead(moment) OVER w AS valid_to, lead(moment) OVER w IS NULL AS is_current,
    churn, contract, monthly_charges, internet_service, payment_method, online_security, streaming_tv, streaming_movies
FROM begins
WINDOW w AS (PARTITION BY subscriber_id ORDER BY moment)
