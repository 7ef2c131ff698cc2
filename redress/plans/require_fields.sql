-- Lines with complaint number, receipt date, product and company, before trimming.
SELECT row_id, complaint_id
FROM {{parsed_lines}} p
WHERE complaint_id IS NOT NULL AND date_received IS NOT NULL AND product IS NOT NULL AND company IS NOT NULL
