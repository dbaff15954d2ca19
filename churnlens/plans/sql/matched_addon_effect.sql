-- uses: clean_subscribers
-- Holders and comparisons of each add-on within groups of alike rows.
WITH rows AS (
    UNPIVOT (SELECT contract, tenure_segment, internet_service, payment_method, senior_citizen, coalesce(churn = 'Yes', false)::INT AS gone,
        online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies FROM clean_subscribers)
    ON online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies INTO NAME addon VALUE has
), groups AS (
    SELECT addon, count(*) FILTER (WHERE has = 'Yes') AS n1, count(*) FILTER (WHERE has = 'No') AS n0,
        avg(gone) FILTER (WHERE has = 'Yes') AS p1, avg(gone) FILTER (WHERE has = 'No') AS p0
    FROM rows GROUP BY addon, contract, tenure_segment, internet_service, payment_method, senior_citizen
), sums AS (
    SELECT addon, sum(n1) AS n, sum(n1 * p1) AS a, sum(n1 * p0) AS b, sqrt(sum(n1 * n1 * (p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0))) AS e
    FROM groups WHERE n1 > 0 AND n0 > 0 GROUP BY addon
)
SELECT l.addon, CAST(coalesce(n, 0) AS BIGINT) AS matched_holders, 100 * a / n AS holder_churn_rate, 100 * b / n AS comparison_churn_rate,
    100 * (a - b) / n AS effect, 100 * e / n AS standard_error
FROM (SELECT unnest(['online_security', 'online_backup', 'device_protection', 'tech_support', 'streaming_tv', 'streaming_movies']) AS addon) l
LEFT JOIN sums USING (addon)
