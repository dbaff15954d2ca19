-- uses: clean_subscribers
-- Every set of the ten services, named by a number whose bits are its services, against all rows.
WITH r AS (
    SELECT (coalesce(phone_service = 'Yes', false)::INT + 2 * coalesce(multiple_lines = 'Yes', false)::INT
        + 4 * coalesce(internet_service = 'DSL', false)::INT + 8 * coalesce(internet_service = 'Fiber optic', false)::INT
        + 16 * coalesce(online_security = 'Yes', false)::INT + 32 * coalesce(online_backup = 'Yes', false)::INT
        + 64 * coalesce(device_protection = 'Yes', false)::INT + 128 * coalesce(tech_support = 'Yes', false)::INT
        + 256 * coalesce(streaming_tv = 'Yes', false)::INT + 512 * coalesce(streaming_movies = 'Yes', false)::INT)::INT AS held,
        coalesce(churn = 'Yes', false)::INT AS gone
    FROM clean_subscribers
), sets AS (
    SELECT s::INT AS s, count(*) AS n, sum(gone)::BIGINT AS c FROM (SELECT unnest(range(1, 1024)) AS s) JOIN r ON held & s::INT = s GROUP BY s
), p AS (
    SELECT avg(gone) AS p, count(*) AS total FROM r
)
SELECT array_to_string(list_filter(['phone_service', 'multiple_lines', 'dsl', 'fiber', 'online_security', 'online_backup', 'device_protection', 'tech_support', 'streaming_tv', 'streaming_movies'],
        lambda x, i: (s >> (i - 1)::INT) & 1 = 1), '+') AS services,
    n AS customers, c AS churned, CAST(CAST((20000 * c + n) // (2 * n) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS churn_rate
FROM sets a, p
WHERE n >= 0.01 * total AND abs(c / n - p) > 3 * sqrt(p * (1 - p) / n)
  AND NOT EXISTS (SELECT 1 FROM sets b WHERE b.s <> a.s AND b.s & a.s = a.s AND b.n = a.n)
