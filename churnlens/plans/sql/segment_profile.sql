-- uses: clean_subscribers
-- Demographic groups with exact mean tenure, mean and total monthly charge.
WITH g AS (
    SELECT
        contract, gender, senior_citizen,
        CAST(count(*) AS BIGINT) AS customers,
        CAST(sum(CAST(tenure AS DECIMAL(24, 10))) * 10000000000 AS HUGEINT) AS tenure_units,
        count(tenure) AS tenure_n,
        CAST(sum(monthly_charges) * 100 AS HUGEINT) AS cents,
        count(monthly_charges) AS charge_n
    FROM clean_subscribers
    GROUP BY contract, gender, senior_citizen
), t AS (
    SELECT *, sum(customers) OVER () AS all_rows FROM g
)
SELECT
    contract,
    gender,
    senior_citizen,
    CASE WHEN senior_citizen = 1 THEN 'Senior' ELSE 'Non-Senior' END AS senior_status,
    customers,
    CAST(CAST((20000 * customers + all_rows) // (2 * all_rows) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS pct_of_customers,
    CASE WHEN tenure_n > 0 THEN CAST(sign(tenure_units) * ((200 * abs(tenure_units) + tenure_n * 10000000000) // (2 * tenure_n * 10000000000)) * 0.01 AS DECIMAL(18, 2)) END AS avg_tenure,
    CASE WHEN charge_n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + charge_n) // (2 * charge_n)) * 0.01 AS DECIMAL(18, 2)) END AS avg_monthly_charges,
    CAST(cents * 0.01 AS DECIMAL(18, 2)) AS total_monthly_charges
FROM t
ORDER BY avg_tenure ASC NULLS FIRST, contract ASC NULLS FIRST, gender ASC NULLS FIRST, senior_citizen ASC NULLS FIRST
