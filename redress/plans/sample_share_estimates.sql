-- Shares of all eligible complaints estimated from the sample.
SELECT (SELECT count(*) FROM {{eligible_complaints}} e) AS eligible_rows,
       count(*) AS sample_rows, avg(is_timely) AS timely_share, avg(has_narrative) AS narrative_share
FROM {{sample_members}} s
