-- The nine dashboard columns of the stored table.
SELECT date_received, year_month, product, issue, company, state, submitted_via, is_timely, has_narrative
FROM {{eligible_complaints}} e
