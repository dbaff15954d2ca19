-- uses: clean_subscribers
-- Share of customers still retained after each whole month of tenure (product-limit estimate).
WITH m AS (
    SELECT CAST(floor(tenure) AS INTEGER) AS m, churn = 'Yes' AS c
    FROM clean_subscribers
    WHERE tenure >= 0
), grid AS (
    SELECT range AS t FROM range(0, (SELECT COALESCE(max(m) + 1, 0) FROM m))
), per AS (
    SELECT
        t,
        (SELECT count(*) FROM m WHERE m.m >= grid.t) AS at_risk,
        (SELECT count(*) FROM m WHERE m.m = grid.t AND m.c) AS churned
    FROM grid
)
SELECT
    CAST(t AS INTEGER) AS tenure_month,
    CAST(at_risk AS BIGINT) AS at_risk,
    CAST(churned AS BIGINT) AS churned,
    product(1.0 - churned / at_risk) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS retained_share
FROM per
ORDER BY t
