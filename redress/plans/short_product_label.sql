-- Chart label of each product.
SELECT product, replace(product, 'Credit reporting or other personal consumer reports', 'Credit reporting') AS short_label
FROM (SELECT DISTINCT product FROM {{eligible_complaints}} e) p
