-- The stored table read back equals the analysis table.
SELECT * FROM {{eligible_complaints}} e
