-- uses: clean_subscribers
-- Churn rates with all subtotals over contract, tenure band and internet service.
SELECT
    GROUPING(contract) = 0 AS by_contract,
    GROUPING(tenure_segment) = 0 AS by_tenure_segment,
    GROUPING(internet_service) = 0 AS by_internet_service,
    contract, tenure_segment, internet_service,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned,
    CAST(CAST((20000 * sum(CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END) + count(*)) // (2 * count(*)) AS HUGEINT) * 0.01 AS DECIMAL(18, 2)) AS churn_rate
FROM clean_subscribers
GROUP BY CUBE (contract, tenure_segment, internet_service)
