-- Companies with at least 100 complaints.
SELECT company, count(*) AS complaints,
       CASE WHEN (count(*)) <> 0 THEN CAST(sign(100 * (sum(is_timely))) * ((2 * abs(100 * (sum(is_timely))) * 100 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS timely_pct,
       CASE WHEN (count(response_days)) <> 0 THEN CAST(sign(sum(response_days)) * ((2 * abs(sum(response_days)) * 100 + (count(response_days))) // (2 * (count(response_days)))) AS DOUBLE) / 100 END AS avg_days_to_route,
       CASE WHEN (count(*)) <> 0 THEN CAST(sign(100 * (sum(has_narrative))) * ((2 * abs(100 * (sum(has_narrative))) * 100 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS narrative_pct
FROM {{eligible_complaints}} e
GROUP BY company
HAVING count(*) >= 100
ORDER BY complaints DESC, company
