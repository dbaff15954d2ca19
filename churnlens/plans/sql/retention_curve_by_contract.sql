-- uses: clean_subscribers
-- Per contract type, the share of customers still retained after each whole month of tenure.
WITH m AS (
    SELECT contract, CAST(floor(tenure) AS INTEGER) AS m, churn = 'Yes' AS c
    FROM clean_subscribers
    WHERE tenure >= 0
), span AS (
    SELECT contract, max(m) AS top FROM m GROUP BY contract
), grid AS (
    SELECT contract, unnest(range(0, top + 1)) AS t FROM span
), per AS (
    SELECT
        grid.contract,
        grid.t,
        (SELECT count(*) FROM m
         WHERE m.contract IS NOT DISTINCT FROM grid.contract AND m.m >= grid.t) AS at_risk,
        (SELECT count(*) FROM m
         WHERE m.contract IS NOT DISTINCT FROM grid.contract AND m.m = grid.t AND m.c) AS churned
    FROM grid
)
SELECT
    contract,
    CAST(t AS INTEGER) AS tenure_month,
    CAST(at_risk AS BIGINT) AS at_risk,
    CAST(churned AS BIGINT) AS churned,
    product(1.0 - churned / at_risk) OVER (PARTITION BY contract ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS retained_share
FROM per
ORDER BY contract ASC NULLS FIRST, t
