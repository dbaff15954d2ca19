-- uses: clean_subscribers
-- Each subscriber's latest row is the one with the latest extracted_at; ties go to the
-- greatest row, comparing the columns as listed.
-- Retained first-year month-to-month internet subscribers (latest row each), highest charge first.
WITH latest AS (
    SELECT * FROM clean_subscribers
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY extracted_at DESC, churn DESC NULLS LAST, contract DESC NULLS LAST, monthly_charges DESC NULLS LAST, internet_service DESC NULLS LAST, payment_method DESC NULLS LAST, online_security DESC NULLS LAST, streaming_tv DESC NULLS LAST, streaming_movies DESC NULLS LAST, tenure_segment DESC NULLS LAST, subscriber_id DESC NULLS LAST, customer_code DESC NULLS LAST, account_id DESC NULLS LAST, gender DESC NULLS LAST, senior_citizen DESC NULLS LAST, partner DESC NULLS LAST, dependents DESC NULLS LAST, tenure DESC NULLS LAST, phone_service DESC NULLS LAST, multiple_lines DESC NULLS LAST, online_backup DESC NULLS LAST, device_protection DESC NULLS LAST, tech_support DESC NULLS LAST, paperless_billing DESC NULLS LAST, total_charges DESC NULLS LAST, extracted_at DESC NULLS LAST, agent_notes DESC NULLS LAST) = 1
)
SELECT subscriber_id, customer_code, account_id, internet_service, tenure, monthly_charges
FROM latest
WHERE (churn IS NULL OR churn <> 'Yes')
  AND contract = 'Month-to-month'
  AND internet_service IN ('DSL', 'Fiber optic')
  AND tenure_segment = 'New (Less than 1 year)'
ORDER BY monthly_charges DESC NULLS LAST, subscriber_id ASC
