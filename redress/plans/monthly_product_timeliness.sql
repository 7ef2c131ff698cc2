-- Volume and timely share per month and product.
SELECT year_month, product, count(*) AS complaints,
       CASE WHEN (count(*)) <> 0 THEN CAST(sign(100 * (sum(is_timely))) * ((2 * abs(100 * (sum(is_timely))) * 100 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS timely_response_pct
FROM {{eligible_complaints}} e
GROUP BY year_month, product
ORDER BY year_month, complaints DESC, product
