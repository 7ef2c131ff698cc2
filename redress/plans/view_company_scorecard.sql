-- 25 largest companies with at least 25 complaints.
SELECT company, count(*) AS complaints, CASE WHEN (count(*)) <> 0 THEN CAST(sign(100 * (sum(is_timely))) * ((2 * abs(100 * (sum(is_timely))) * 100 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS timely_pct
FROM {{eligible_complaints}} e
GROUP BY company HAVING count(*) >= 25
ORDER BY complaints DESC, company LIMIT 25
