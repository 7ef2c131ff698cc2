-- Growth for groups with at least 25 recent complaints.
SELECT product, issue, recent_90d, prior_90d,
       CASE WHEN (greatest(prior_90d, 10)) <> 0 THEN CAST(sign(100 * (recent_90d - prior_90d)) * ((2 * abs(100 * (recent_90d - prior_90d)) * 10 + (greatest(prior_90d, 10))) // (2 * (greatest(prior_90d, 10)))) AS DOUBLE) / 10 END AS growth_pct
FROM {{period_counts}} c
WHERE recent_90d >= 25
ORDER BY growth_pct DESC, product NULLS FIRST, issue NULLS FIRST
