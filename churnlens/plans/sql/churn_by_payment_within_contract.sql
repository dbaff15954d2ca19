-- uses: clean_subscribers
-- Churn rate per payment method inside each contract type, against the whole contract's rate.
WITH g AS (
    SELECT
        contract, payment_method,
        CAST(count(*) AS BIGINT) AS customers,
        CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned
    FROM clean_subscribers
    GROUP BY contract, payment_method
), t AS (
    SELECT *,
        sum(customers) OVER (PARTITION BY contract) AS contract_customers,
        sum(churned) OVER (PARTITION BY contract) AS contract_churned
    FROM g
), r AS (
    SELECT
        contract, payment_method, customers, churned,
        CAST(CAST((20000 * churned + customers) // (2 * customers) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS churn_rate,
        CAST(CAST((20000 * contract_churned + contract_customers) // (2 * contract_customers) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS contract_churn_rate
    FROM t
)
SELECT
    contract, payment_method, customers, churned, churn_rate, contract_churn_rate,
    CAST(churn_rate - contract_churn_rate AS DECIMAL(18, 2)) AS rate_vs_contract
FROM r
ORDER BY contract ASC NULLS FIRST, churn_rate DESC, payment_method ASC NULLS FIRST
