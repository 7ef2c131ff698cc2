-- Clean complaints received on or after 2024-01-01.
SELECT date_received, product, sub_product, issue, sub_issue, narrative, company_public_response, company, state, zip_code, tags, consumer_consent, submitted_via, date_sent_to_company, company_response, timely_response, consumer_disputed, complaint_id, year_month, response_days, is_timely, has_narrative, narrative_word_count
FROM {{clean_complaints}} c
WHERE date_received >= DATE '2024-01-01'
