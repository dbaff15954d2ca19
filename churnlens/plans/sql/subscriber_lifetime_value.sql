-- uses: clean_subscribers
-- Each retained subscriber's chances to stay for 1 to 36 more months, from its contract's rates.
WITH r AS (
    SELECT contract, floor(tenure) AS m, coalesce(churn = 'Yes', false) AS gone FROM clean_subscribers WHERE tenure >= 0
), mean AS (
    SELECT contract, max(m) AS longest, count(*) FILTER (WHERE gone) / sum(m + 1) AS rate FROM r GROUP BY contract
), rates AS (
    SELECT c.contract, c.s, count(*) FILTER (WHERE r.gone AND r.m = c.s) / count(*) AS rate
    FROM (SELECT DISTINCT contract, m AS s FROM r) c JOIN r ON r.contract IS NOT DISTINCT FROM c.contract AND r.m >= c.s
    GROUP BY c.contract, c.s
), starts AS (
    SELECT DISTINCT contract, m FROM r
), ahead AS (
    SELECT s.contract, s.m, j.j, CASE WHEN s.m + j.j - 1 > mean.longest THEN mean.rate ELSE coalesce(rates.rate, 0) END AS rate
    FROM starts s
    CROSS JOIN (SELECT unnest(range(1, 37)) AS j) j
    JOIN mean ON mean.contract IS NOT DISTINCT FROM s.contract
    LEFT JOIN rates ON rates.contract IS NOT DISTINCT FROM s.contract AND rates.s = s.m + j.j - 1
), chances AS (
    SELECT contract, m, j, product(1 - rate) OVER (PARTITION BY contract, m ORDER BY j) AS chance FROM ahead
), factors AS (
    SELECT contract, m, sum(chance) AS months, sum(chance / 1.01 ** j) AS worth FROM chances GROUP BY contract, m
), latest AS (
    SELECT * FROM clean_subscribers
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY extracted_at DESC, churn DESC NULLS LAST, contract DESC NULLS LAST, monthly_charges DESC NULLS LAST, internet_service DESC NULLS LAST, payment_method DESC NULLS LAST, online_security DESC NULLS LAST, streaming_tv DESC NULLS LAST, streaming_movies DESC NULLS LAST, tenure_segment DESC NULLS LAST, tenure DESC NULLS LAST) = 1
)
SELECT l.subscriber_id, f.months AS expected_months, CAST(l.monthly_charges AS DOUBLE) * f.worth AS expected_revenue
FROM latest l JOIN factors f ON f.contract IS NOT DISTINCT FROM l.contract AND f.m = floor(l.tenure)
WHERE l.tenure >= 0 AND l.churn IS DISTINCT FROM 'Yes'
