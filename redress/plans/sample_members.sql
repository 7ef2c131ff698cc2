-- Eligible complaints with the 250,000 smallest sample keys.
SELECT e.*, k.sample_key
FROM {{eligible_complaints}} e
JOIN {{sample_key}} k USING (complaint_id)
QUALIFY row_number() OVER (ORDER BY k.sample_key) <= 250000
