-- uses: clean_subscribers
-- Churn rate per contract and tenure band, with each pair's share of all churned rows.
WITH g AS (
    SELECT
        contract, tenure_segment,
        CAST(count(*) AS BIGINT) AS customers,
        CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
    FROM clean_subscribers
    GROUP BY contract, tenure_segment
), t AS (
    SELECT *, sum(churned) OVER () AS all_churned FROM g
)
SELECT
    contract, tenure_segment, customers, churned,
    CAST(CAST((20000 * churned + customers) // (2 * customers) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS churn_rate,
    CASE WHEN all_churned > 0 THEN CAST(CAST((20000 * churned + all_churned) // (2 * all_churned) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) END AS pct_of_churned
FROM t
ORDER BY churn_rate DESC, contract ASC NULLS FIRST, tenure_segment ASC NULLS FIRST
