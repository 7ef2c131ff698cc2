-- Complaints kept by the dashboard filters.
SELECT complaint_id, date_received, product, state FROM {{dashboard_view}} v
