-- Export order of the sample.
SELECT complaint_id, date_received,
       row_number() OVER (ORDER BY date_received, complaint_id) AS export_position
FROM {{sample_members}} s
