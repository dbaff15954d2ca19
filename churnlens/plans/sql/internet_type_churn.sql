-- uses: clean_subscribers
-- How DSL, fiber and no-internet customers split by outcome.
WITH g AS (
    SELECT
        churn,
        CAST(count(*) AS BIGINT) AS customers,
        CAST(sum(CASE WHEN internet_service = 'DSL' THEN 1 ELSE 0 END) AS BIGINT) AS dsl_count,
        CAST(sum(CASE WHEN internet_service = 'Fiber optic' THEN 1 ELSE 0 END) AS BIGINT) AS fiber_count,
        CAST(sum(CASE WHEN internet_service = 'No' THEN 1 ELSE 0 END) AS BIGINT) AS no_internet_count
    FROM clean_subscribers
    GROUP BY churn
), t AS (
    SELECT *, sum(customers) OVER () AS all_rows, sum(dsl_count) OVER () AS dsl_all, sum(fiber_count) OVER () AS fiber_all, sum(no_internet_count) OVER () AS no_internet_all FROM g
)
SELECT
    churn,
    CASE WHEN churn = 'Yes' THEN 'Churned' ELSE 'Retained' END AS churn_status,
    customers,
    CAST(CAST((20000 * customers + all_rows) // (2 * all_rows) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS pct_of_customers,
    dsl_count,
    CASE WHEN dsl_all > 0 THEN CAST(CAST((20000 * dsl_count + dsl_all) // (2 * dsl_all) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) END AS dsl_pct,
    fiber_count,
    CASE WHEN fiber_all > 0 THEN CAST(CAST((20000 * fiber_count + fiber_all) // (2 * fiber_all) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) END AS fiber_pct,
    no_internet_count,
    CASE WHEN no_internet_all > 0 THEN CAST(CAST((20000 * no_internet_count + no_internet_all) // (2 * no_internet_all) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) END AS no_internet_pct
FROM t
