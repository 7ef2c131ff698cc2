-- Test rows scored by their company's training relief share.
SELECT t.*, coalesce(s.share, o.overall) AS score,
       CASE WHEN coalesce(s.share, o.overall) >= o.overall THEN 1 ELSE 0 END AS prediction
FROM {{holdout_test}} t
LEFT JOIN (SELECT company, avg(received_relief) AS share FROM {{holdout_train}} a WHERE company IS NOT NULL GROUP BY company) s USING (company)
CROSS JOIN (SELECT avg(received_relief) AS overall FROM {{holdout_train}} b) o
