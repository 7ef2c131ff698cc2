-- Derived analysis columns of each clean complaint.
SELECT complaint_id, year_month, response_days, is_timely, has_narrative, narrative_word_count
FROM {{clean_complaints}} c
