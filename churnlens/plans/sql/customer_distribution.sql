-- uses: clean_subscribers
-- Size and share of each contract, gender and senior group, largest share first.
WITH g AS (
    SELECT contract, gender, senior_citizen, CAST(count(*) AS BIGINT) AS customers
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
    CAST(CAST((20000 * customers + all_rows) // (2 * all_rows) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS pct_of_customers
FROM t
ORDER BY pct_of_customers DESC, contract ASC NULLS FIRST, gender ASC NULLS FIRST, senior_citizen ASC NULLS FIRST
