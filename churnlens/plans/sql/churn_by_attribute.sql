-- uses: clean_subscribers
-- Churn rate for every value of every categorical attribute, in one long table.
SELECT attribute, value, customers, churned,
    CAST(CAST((20000 * churned + customers) // (2 * customers) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS churn_rate
FROM (
SELECT 0 AS pos, 'gender' AS attribute, CAST(gender AS VARCHAR) AS value,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
FROM clean_subscribers GROUP BY gender
UNION ALL
SELECT 1 AS pos, 'senior_citizen' AS attribute, CAST(senior_citizen AS VARCHAR) AS value,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
FROM clean_subscribers GROUP BY senior_citizen
UNION ALL
SELECT 2 AS pos, 'partner' AS attribute, CAST(partner AS VARCHAR) AS value,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
FROM clean_subscribers GROUP BY partner
UNION ALL
SELECT 3 AS pos, 'dependents' AS attribute, CAST(dependents AS VARCHAR) AS value,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
FROM clean_subscribers GROUP BY dependents
UNION ALL
SELECT 4 AS pos, 'phone_service' AS attribute, CAST(phone_service AS VARCHAR) AS value,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
FROM clean_subscribers GROUP BY phone_service
UNION ALL
SELECT 5 AS pos, 'multiple_lines' AS attribute, CAST(multiple_lines AS VARCHAR) AS value,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
FROM clean_subscribers GROUP BY multiple_lines
UNION ALL
SELECT 6 AS pos, 'internet_service' AS attribute, CAST(internet_service AS VARCHAR) AS value,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
FROM clean_subscribers GROUP BY internet_service
UNION ALL
SELECT 7 AS pos, 'online_security' AS attribute, CAST(online_security AS VARCHAR) AS value,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
FROM clean_subscribers GROUP BY online_security
UNION ALL
SELECT 8 AS pos, 'online_backup' AS attribute, CAST(online_backup AS VARCHAR) AS value,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
FROM clean_subscribers GROUP BY online_backup
UNION ALL
SELECT 9 AS pos, 'device_protection' AS attribute, CAST(device_protection AS VARCHAR) AS value,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
FROM clean_subscribers GROUP BY device_protection
UNION ALL
SELECT 10 AS pos, 'tech_support' AS attribute, CAST(tech_support AS VARCHAR) AS value,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
FROM clean_subscribers GROUP BY tech_support
UNION ALL
SELECT 11 AS pos, 'streaming_tv' AS attribute, CAST(streaming_tv AS VARCHAR) AS value,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
FROM clean_subscribers GROUP BY streaming_tv
UNION ALL
SELECT 12 AS pos, 'streaming_movies' AS attribute, CAST(streaming_movies AS VARCHAR) AS value,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
FROM clean_subscribers GROUP BY streaming_movies
UNION ALL
SELECT 13 AS pos, 'contract' AS attribute, CAST(contract AS VARCHAR) AS value,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
FROM clean_subscribers GROUP BY contract
UNION ALL
SELECT 14 AS pos, 'paperless_billing' AS attribute, CAST(paperless_billing AS VARCHAR) AS value,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
FROM clean_subscribers GROUP BY paperless_billing
UNION ALL
SELECT 15 AS pos, 'payment_method' AS attribute, CAST(payment_method AS VARCHAR) AS value,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
FROM clean_subscribers GROUP BY payment_method
UNION ALL
SELECT 16 AS pos, 'tenure_segment' AS attribute, CAST(tenure_segment AS VARCHAR) AS value,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
FROM clean_subscribers GROUP BY tenure_segment
)
ORDER BY pos, value ASC NULLS FIRST
