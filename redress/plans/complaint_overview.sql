-- Headline record of the analysis table.
SELECT count(*) AS complaints, count(DISTINCT company) AS companies, count(DISTINCT product) AS products,
       CASE WHEN (count(*)) <> 0 THEN CAST(sign(100 * (sum(is_timely))) * ((2 * abs(100 * (sum(is_timely))) * 100 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS timely_pct,
       CASE WHEN (count(*)) <> 0 THEN CAST(sign(100 * (sum(has_narrative))) * ((2 * abs(100 * (sum(has_narrative))) * 100 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS narrative_pct,
       min(date_received) AS min_date, max(date_received) AS max_date
FROM {{eligible_complaints}} e
