-- Twelve most frequent products.
SELECT product, count(*) AS complaints FROM {{eligible_complaints}} e
GROUP BY product ORDER BY complaints DESC, product NULLS FIRST LIMIT 12
