-- uses: clean_subscribers
-- How phone-only, internet-only and phone-plus-internet customers split by outcome.
WITH g AS (
    SELECT
        churn,
        CAST(count(*) AS BIGINT) AS customers,
        CAST(sum(CASE WHEN phone_service = 'Yes' AND internet_service = 'No' THEN 1 ELSE 0 END) AS BIGINT) AS phone_only_count,
        CAST(sum(CASE WHEN phone_service = 'No' AND internet_service <> 'No' THEN 1 ELSE 0 END) AS BIGINT) AS internet_only_count,
        CAST(sum(CASE WHEN phone_service = 'Yes' AND internet_service <> 'No' THEN 1 ELSE 0 END) AS BIGINT) AS both_count
    FROM clean_subscribers
    GROUP BY churn
), t AS (
    SELECT *, sum(customers) OVER () AS all_rows, sum(phone_only_count) OVER () AS phone_only_all, sum(internet_only_count) OVER () AS internet_only_all, sum(both_count) OVER () AS both_all FROM g
)
SELECT
    churn,
    CASE WHEN churn = 'Yes' THEN 'Churned' ELSE 'Retained' END AS churn_status,
    customers,
    CAST(CAST((20000 * customers + all_rows) // (2 * all_rows) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS pct_of_customers,
    phone_only_count,
    CASE WHEN phone_only_all > 0 THEN CAST(CAST((20000 * phone_only_count + phone_only_all) // (2 * phone_only_all) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) END AS phone_only_pct,
    internet_only_count,
    CASE WHEN internet_only_all > 0 THEN CAST(CAST((20000 * internet_only_count + internet_only_all) // (2 * internet_only_all) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) END AS internet_only_pct,
    both_count,
    CASE WHEN both_all > 0 THEN CAST(CAST((20000 * both_count + both_all) // (2 * both_all) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) END AS both_pct
FROM t
