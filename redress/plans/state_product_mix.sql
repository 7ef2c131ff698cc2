-- Counts per known state and product.
SELECT state, product, count(*) AS complaints
FROM {{eligible_complaints}} e
WHERE state IS NOT NULL
GROUP BY state, product
ORDER BY complaints DESC, state, product
