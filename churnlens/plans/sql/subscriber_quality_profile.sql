-- Per extract column: rows, NULLs, blanks, untrimmed, distinct and unparseable values.
SELECT column_name, "rows", nulls, blanks, untrimmed, distinct_values, unparseable
FROM (
SELECT 0 AS pos, 'subscriber_id' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(subscriber_id) AS BIGINT) AS nulls,
    CAST(0 AS BIGINT) AS blanks,
    CAST(0 AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT subscriber_id) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 1 AS pos, 'customer_code' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(customer_code) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(customer_code) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(customer_code) <> '' AND customer_code <> trim(customer_code)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT customer_code) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 2 AS pos, 'account_id' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(account_id) AS BIGINT) AS nulls,
    CAST(0 AS BIGINT) AS blanks,
    CAST(0 AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT account_id) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 3 AS pos, 'gender' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(gender) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(gender) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(gender) <> '' AND gender <> trim(gender)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT gender) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 4 AS pos, 'senior_citizen' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(senior_citizen) AS BIGINT) AS nulls,
    CAST(0 AS BIGINT) AS blanks,
    CAST(0 AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT senior_citizen) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 5 AS pos, 'partner' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(partner) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(partner) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(partner) <> '' AND partner <> trim(partner)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT partner) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 6 AS pos, 'dependents' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(dependents) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(dependents) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(dependents) <> '' AND dependents <> trim(dependents)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT dependents) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 7 AS pos, 'tenure' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(tenure) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(tenure) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(tenure) <> '' AND tenure <> trim(tenure)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT tenure) AS BIGINT) AS distinct_values,
    CAST(count(*) FILTER (WHERE trim(tenure) <> '' AND NOT regexp_full_match(trim(tenure), '[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)')) AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 8 AS pos, 'phone_service' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(phone_service) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(phone_service) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(phone_service) <> '' AND phone_service <> trim(phone_service)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT phone_service) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 9 AS pos, 'multiple_lines' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(multiple_lines) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(multiple_lines) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(multiple_lines) <> '' AND multiple_lines <> trim(multiple_lines)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT multiple_lines) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 10 AS pos, 'internet_service' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(internet_service) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(internet_service) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(internet_service) <> '' AND internet_service <> trim(internet_service)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT internet_service) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 11 AS pos, 'online_security' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(online_security) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(online_security) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(online_security) <> '' AND online_security <> trim(online_security)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT online_security) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 12 AS pos, 'online_backup' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(online_backup) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(online_backup) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(online_backup) <> '' AND online_backup <> trim(online_backup)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT online_backup) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 13 AS pos, 'device_protection' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(device_protection) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(device_protection) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(device_protection) <> '' AND device_protection <> trim(device_protection)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT device_protection) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 14 AS pos, 'tech_support' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(tech_support) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(tech_support) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(tech_support) <> '' AND tech_support <> trim(tech_support)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT tech_support) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 15 AS pos, 'streaming_tv' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(streaming_tv) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(streaming_tv) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(streaming_tv) <> '' AND streaming_tv <> trim(streaming_tv)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT streaming_tv) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 16 AS pos, 'streaming_movies' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(streaming_movies) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(streaming_movies) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(streaming_movies) <> '' AND streaming_movies <> trim(streaming_movies)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT streaming_movies) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 17 AS pos, 'contract' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(contract) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(contract) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(contract) <> '' AND contract <> trim(contract)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT contract) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 18 AS pos, 'paperless_billing' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(paperless_billing) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(paperless_billing) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(paperless_billing) <> '' AND paperless_billing <> trim(paperless_billing)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT paperless_billing) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 19 AS pos, 'payment_method' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(payment_method) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(payment_method) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(payment_method) <> '' AND payment_method <> trim(payment_method)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT payment_method) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 20 AS pos, 'monthly_charges' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(monthly_charges) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(monthly_charges) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(monthly_charges) <> '' AND monthly_charges <> trim(monthly_charges)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT monthly_charges) AS BIGINT) AS distinct_values,
    CAST(count(*) FILTER (WHERE trim(monthly_charges) <> '' AND NOT regexp_full_match(trim(monthly_charges), '[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)')) AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 21 AS pos, 'total_charges' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(total_charges) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(total_charges) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(total_charges) <> '' AND total_charges <> trim(total_charges)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT total_charges) AS BIGINT) AS distinct_values,
    CAST(count(*) FILTER (WHERE trim(total_charges) <> '' AND NOT regexp_full_match(trim(total_charges), '[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)')) AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 22 AS pos, 'churn' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(churn) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(churn) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(churn) <> '' AND churn <> trim(churn)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT churn) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 23 AS pos, 'extracted_at' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(extracted_at) AS BIGINT) AS nulls,
    CAST(0 AS BIGINT) AS blanks,
    CAST(0 AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT extracted_at) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
UNION ALL
SELECT 24 AS pos, 'agent_notes' AS column_name,
    CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) - count(agent_notes) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE trim(agent_notes) = '') AS BIGINT) AS blanks,
    CAST(count(*) FILTER (WHERE trim(agent_notes) <> '' AND agent_notes <> trim(agent_notes)) AS BIGINT) AS untrimmed,
    CAST(count(DISTINCT agent_notes) AS BIGINT) AS distinct_values,
    CAST(0 AS BIGINT) AS unparseable
FROM subscriber_extract
)
ORDER BY pos
