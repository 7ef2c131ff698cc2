-- Period counts and the unrounded recent untimely rate.
SELECT product, issue, recent_90d, prior_90d,
       CASE WHEN recent_90d > 0 THEN CAST(recent_untimely AS DOUBLE) / recent_90d END AS recent_untimely_rate
FROM {{period_counts}} c
