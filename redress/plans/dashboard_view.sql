-- The dashboard's default filter choice.
SELECT * FROM {{eligible_complaints}} e
WHERE product IN ('Credit card or charge card', 'Home loan', 'Collections on a debt')
  AND state IN ('CA', 'TX', 'NY', 'FL')
  AND date_received BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
