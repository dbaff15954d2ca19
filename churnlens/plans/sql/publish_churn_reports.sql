-- uses: churn_rate_overall, churn_ratio, customer_distribution, segment_profile, churn_by_contract, churn_by_senior, churn_by_tenure, churn_by_payment, revenue_impact, charge_premium, revenue_at_risk, addon_churn, service_bundle_churn, internet_type_churn, high_risk_segments
-- One row per published report with the number of rows it holds.
SELECT 'churn_rate_overall' AS report, CAST(count(*) AS BIGINT) AS row_count FROM churn_rate_overall
UNION ALL
SELECT 'churn_ratio' AS report, CAST(count(*) AS BIGINT) AS row_count FROM churn_ratio
UNION ALL
SELECT 'customer_distribution' AS report, CAST(count(*) AS BIGINT) AS row_count FROM customer_distribution
UNION ALL
SELECT 'segment_profile' AS report, CAST(count(*) AS BIGINT) AS row_count FROM segment_profile
UNION ALL
SELECT 'churn_by_contract' AS report, CAST(count(*) AS BIGINT) AS row_count FROM churn_by_contract
UNION ALL
SELECT 'churn_by_senior' AS report, CAST(count(*) AS BIGINT) AS row_count FROM churn_by_senior
UNION ALL
SELECT 'churn_by_tenure' AS report, CAST(count(*) AS BIGINT) AS row_count FROM churn_by_tenure
UNION ALL
SELECT 'churn_by_payment' AS report, CAST(count(*) AS BIGINT) AS row_count FROM churn_by_payment
UNION ALL
SELECT 'revenue_impact' AS report, CAST(count(*) AS BIGINT) AS row_count FROM revenue_impact
UNION ALL
SELECT 'charge_premium' AS report, CAST(count(*) AS BIGINT) AS row_count FROM charge_premium
UNION ALL
SELECT 'revenue_at_risk' AS report, CAST(count(*) AS BIGINT) AS row_count FROM revenue_at_risk
UNION ALL
SELECT 'addon_churn' AS report, CAST(count(*) AS BIGINT) AS row_count FROM addon_churn
UNION ALL
SELECT 'service_bundle_churn' AS report, CAST(count(*) AS BIGINT) AS row_count FROM service_bundle_churn
UNION ALL
SELECT 'internet_type_churn' AS report, CAST(count(*) AS BIGINT) AS row_count FROM internet_type_churn
UNION ALL
SELECT 'high_risk_segments' AS report, CAST(count(*) AS BIGINT) AS row_count FROM high_risk_segments
