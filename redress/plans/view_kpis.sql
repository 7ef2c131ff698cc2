-- Headline numbers of the filtered view.
SELECT count(*) AS complaints, count(DISTINCT company) AS companies,
       CASE WHEN (count(*)) <> 0 THEN CAST(sign(100 * (sum(is_timely))) * ((2 * abs(100 * (sum(is_timely))) * 10 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10 END AS timely_pct, count(DISTINCT product) AS products
FROM {{dashboard_view}} v
