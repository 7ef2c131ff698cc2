-- Receipt and routing dates from the three accepted forms.
SELECT row_id,
       CASE WHEN regexp_full_match(date_received, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date_received, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(date_received, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(date_received, '%Y-%m-%dT%H:%M:%S') AS DATE)
         WHEN regexp_full_match(date_received, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(date_received, '%m/%d/%Y') AS DATE) END AS date_received,
       CASE WHEN regexp_full_match(date_sent_to_company, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date_sent_to_company, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(date_sent_to_company, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(date_sent_to_company, '%Y-%m-%dT%H:%M:%S') AS DATE)
         WHEN regexp_full_match(date_sent_to_company, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(date_sent_to_company, '%m/%d/%Y') AS DATE) END AS date_sent_to_company
FROM {{conform_columns}} c
