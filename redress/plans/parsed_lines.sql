-- Conformed lines with parsed dates and complaint numbers.
SELECT c.row_id, c.source_file,
       d.date_received, c.product, c.sub_product, c.issue, c.sub_issue, c.narrative, c.company_public_response, c.company, c.state, c.zip_code, c.tags, c.consumer_consent, c.submitted_via, d.date_sent_to_company, c.company_response, c.timely_response, c.consumer_disputed, i.complaint_id
FROM {{conform_columns}} c
JOIN {{parse_dates}} d USING (row_id)
JOIN {{parse_ids}} i USING (row_id)
