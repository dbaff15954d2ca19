-- uses: clean_subscribers
-- Per band and internet type: lost month-to-month revenue, and what the one-year churn rate would have kept.
WITH counts AS (
    SELECT tenure_segment, internet_service,
        CAST(count(*) FILTER (WHERE contract = 'Month-to-month') AS HUGEINT) AS m,
        CAST(count(*) FILTER (WHERE contract = 'Month-to-month' AND churn = 'Yes') AS HUGEINT) AS m_left,
        CAST(count(*) FILTER (WHERE contract = 'One year') AS HUGEINT) AS y,
        CAST(count(*) FILTER (WHERE contract = 'One year' AND churn = 'Yes') AS HUGEINT) AS y_left,
        CAST(coalesce(sum(monthly_charges) FILTER (WHERE contract = 'Month-to-month' AND churn = 'Yes'), 0) * 100 AS HUGEINT) AS lost
    FROM clean_subscribers GROUP BY ALL
), saved AS (
    SELECT *, lost * greatest(y * m_left - y_left * m, 0) AS part, y * m_left AS whole,
        (SELECT CAST(sum(monthly_charges) * 100 AS HUGEINT) FROM clean_subscribers WHERE churn = 'Yes') AS total
    FROM counts WHERE m_left > 0
)
SELECT tenure_segment, internet_service,
    CAST(lost * 0.01 AS DECIMAL(18, 2)) AS monthly_revenue_lost,
    CAST(((20000 * m_left + m) // (2 * m)) * 0.01 AS DECIMAL(18, 2)) AS monthly_churn_rate,
    CASE WHEN y > 0 THEN CAST(((20000 * y_left + y) // (2 * y)) * 0.01 AS DECIMAL(18, 2)) END AS one_year_churn_rate,
    CASE WHEN y > 0 THEN CAST(((2 * part + whole) // (2 * whole)) * 0.01 AS DECIMAL(18, 2)) END AS recoverable_revenue,
    CASE WHEN y > 0 AND total > 0 THEN CAST(((20000 * part + whole * total) // (2 * whole * total)) * 0.01 AS DECIMAL(18, 2)) END AS pct_of_revenue_lost
FROM saved
ORDER BY recoverable_revenue DESC NULLS LAST, tenure_segment ASC NULLS FIRST, internet_service ASC NULLS FIRST
