-- One validated, deduplicated, trimmed row per complaint with derived columns.
SELECT p.row_id, p.source_file,
       p.date_received, t.product, t.sub_product, t.issue, t.sub_issue, t.narrative, p.company_public_response, t.company, t.state, p.zip_code, t.tags, p.consumer_consent, t.submitted_via, p.date_sent_to_company, t.company_response, t.timely_response, p.consumer_disputed, p.complaint_id,
       strftime(p.date_received, '%Y-%m') AS year_month,
       CAST(date_diff('day', p.date_received, p.date_sent_to_company) AS INTEGER) AS response_days,
       CASE WHEN lower(t.timely_response) = 'yes' THEN 1 ELSE 0 END AS is_timely,
       CASE WHEN t.narrative IS NOT NULL THEN 1 ELSE 0 END AS has_narrative,
       CAST(len(regexp_extract_all(coalesce(t.narrative, ''), '[^\t\n\x0B\f\r \x1C-\x1F\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS INTEGER) AS narrative_word_count
FROM {{parsed_lines}} p
JOIN {{dedup_by_id}} k ON p.row_id = k.row_id
JOIN {{trim_text}} t ON p.row_id = t.row_id
