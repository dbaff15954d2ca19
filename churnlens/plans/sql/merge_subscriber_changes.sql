-- uses: clean_subscribers
-- Each subscriber's latest row is the one with the latest extracted_at; ties go to the
-- greatest row, comparing the columns as listed.
-- Current state: each subscriber's latest cleaned row with, per attribute, the change that took
-- effect last (ties: larger change_id) applied when it took effect after that row was extracted.
WITH base AS (
    SELECT * FROM clean_subscribers
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY extracted_at DESC, churn DESC NULLS LAST, contract DESC NULLS LAST, monthly_charges DESC NULLS LAST, internet_service DESC NULLS LAST, payment_method DESC NULLS LAST, online_security DESC NULLS LAST, streaming_tv DESC NULLS LAST, streaming_movies DESC NULLS LAST, tenure_segment DESC NULLS LAST, subscriber_id DESC NULLS LAST, customer_code DESC NULLS LAST, account_id DESC NULLS LAST, gender DESC NULLS LAST, senior_citizen DESC NULLS LAST, partner DESC NULLS LAST, dependents DESC NULLS LAST, tenure DESC NULLS LAST, phone_service DESC NULLS LAST, multiple_lines DESC NULLS LAST, online_backup DESC NULLS LAST, device_protection DESC NULLS LAST, tech_support DESC NULLS LAST, paperless_billing DESC NULLS LAST, total_charges DESC NULLS LAST, extracted_at DESC NULLS LAST, agent_notes DESC NULLS LAST) = 1
), ch AS (
    SELECT DISTINCT
        c.change_id, c.subscriber_id, c.field, c.changed_at,
        CASE
            WHEN c.field = 'churn' THEN
                CASE lower(trim(c.new_value)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' ELSE NULLIF(trim(c.new_value), '') END
            ELSE NULLIF(trim(c.new_value), '')
        END AS v
    FROM subscriber_changes c
    JOIN base b ON c.subscriber_id = b.subscriber_id AND c.changed_at > b.extracted_at
    WHERE c.field IN ('churn', 'contract', 'monthly_charges', 'internet_service', 'payment_method', 'online_security', 'streaming_tv', 'streaming_movies')
      AND (c.field <> 'monthly_charges'
           OR NULLIF(trim(c.new_value), '') IS NULL
           OR regexp_full_match(trim(c.new_value), '[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)'))
), win AS (
    SELECT * FROM ch
    QUALIFY row_number() OVER (PARTITION BY subscriber_id, field ORDER BY changed_at DESC, change_id DESC) = 1
), p AS (
    SELECT
        subscriber_id,
        max(changed_at) AS last_changed_at,
        bool_or(field = 'churn') AS has_churn,
        max(v) FILTER (WHERE field = 'churn') AS new_churn,
        bool_or(field = 'contract') AS has_contract,
        max(v) FILTER (WHERE field = 'contract') AS new_contract,
        bool_or(field = 'monthly_charges') AS has_monthly_charges,
        max(v) FILTER (WHERE field = 'monthly_charges') AS new_monthly_charges,
        bool_or(field = 'internet_service') AS has_internet_service,
        max(v) FILTER (WHERE field = 'internet_service') AS new_internet_service,
        bool_or(field = 'payment_method') AS has_payment_method,
        max(v) FILTER (WHERE field = 'payment_method') AS new_payment_method,
        bool_or(field = 'online_security') AS has_online_security,
        max(v) FILTER (WHERE field = 'online_security') AS new_online_security,
        bool_or(field = 'streaming_tv') AS has_streaming_tv,
        max(v) FILTER (WHERE field = 'streaming_tv') AS new_streaming_tv,
        bool_or(field = 'streaming_movies') AS has_streaming_movies,
        max(v) FILTER (WHERE field = 'streaming_movies') AS new_streaming_movies
    FROM win
    GROUP BY subscriber_id
)
SELECT
    b.subscriber_id,
    b.customer_code,
    b.account_id,
    b.gender,
    b.senior_citizen,
    b.partner,
    b.dependents,
    b.tenure,
    b.phone_service,
    b.multiple_lines,
    CASE WHEN p.has_internet_service THEN p.new_internet_service ELSE b.internet_service END AS internet_service,
    CASE WHEN p.has_online_security THEN p.new_online_security ELSE b.online_security END AS online_security,
    b.online_backup,
    b.device_protection,
    b.tech_support,
    CASE WHEN p.has_streaming_tv THEN p.new_streaming_tv ELSE b.streaming_tv END AS streaming_tv,
    CASE WHEN p.has_streaming_movies THEN p.new_streaming_movies ELSE b.streaming_movies END AS streaming_movies,
    CASE WHEN p.has_contract THEN p.new_contract ELSE b.contract END AS contract,
    b.paperless_billing,
    CASE WHEN p.has_payment_method THEN p.new_payment_method ELSE b.payment_method END AS payment_method,
    CASE WHEN p.has_monthly_charges THEN CAST(p.new_monthly_charges AS DECIMAL(12, 2)) ELSE b.monthly_charges END AS monthly_charges,
    b.total_charges,
    CASE WHEN p.has_churn THEN p.new_churn ELSE b.churn END AS churn,
    b.extracted_at,
    b.agent_notes,
    b.tenure_segment,
    p.last_changed_at
FROM base b
LEFT JOIN p ON p.subscriber_id = b.subscriber_id
