-- Earliest and latest receipt dates.
SELECT min(date_received) AS min_date, max(date_received) AS max_date FROM {{eligible_complaints}} e
