-- First valid line of each complaint in extract order.
SELECT complaint_id, min(row_id) AS row_id
FROM {{require_fields}} r
GROUP BY complaint_id
