-- The two adjacent 90-day periods ending at the newest receipt date.
SELECT max(date_received) AS latest_date,
       CAST(max(date_received) - INTERVAL 89 DAY AS DATE) AS recent_start,
       CAST(max(date_received) - INTERVAL 179 DAY AS DATE) AS prior_start,
       CAST(max(date_received) - INTERVAL 90 DAY AS DATE) AS prior_end
FROM {{eligible_complaints}} e
