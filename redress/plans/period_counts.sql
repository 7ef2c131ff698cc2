-- Recent and prior counts and untimely recent rows per product and issue.
SELECT product, issue,
       CAST(sum(CASE WHEN date_received >= b.recent_start THEN 1 ELSE 0 END) AS BIGINT) AS recent_90d,
       CAST(sum(CASE WHEN date_received BETWEEN b.prior_start AND b.prior_end THEN 1 ELSE 0 END) AS BIGINT) AS prior_90d,
       CAST(sum(CASE WHEN date_received >= b.recent_start THEN 1 - is_timely ELSE 0 END) AS BIGINT) AS recent_untimely
FROM {{eligible_complaints}} e, {{attach_window_bounds}} b
GROUP BY product, issue
