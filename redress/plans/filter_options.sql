-- Sorted filter choices.
SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) AS INTEGER) AS position
FROM (
  SELECT DISTINCT 'product' AS field, product AS value FROM {{eligible_complaints}} e WHERE product IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'state' AS field, state AS value FROM {{eligible_complaints}} e WHERE state IS NOT NULL
) o
