-- Seven largest products, smallest first.
SELECT * FROM (
  SELECT product, count(*) AS complaints FROM {{eligible_complaints}} e
  GROUP BY product ORDER BY complaints DESC, product NULLS FIRST LIMIT 7
) t ORDER BY complaints, product DESC NULLS LAST
