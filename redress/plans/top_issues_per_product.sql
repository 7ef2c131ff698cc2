-- Issues in the top five dense ranks per product.
SELECT product, issue, complaints
FROM (
  SELECT product, issue, count(*) AS complaints,
         dense_rank() OVER (PARTITION BY product ORDER BY count(*) DESC) AS issue_rank
  FROM {{eligible_complaints}} e
  GROUP BY product, issue
) ranked
WHERE issue_rank <= 5
ORDER BY product, complaints DESC, issue NULLS FIRST
