-- The analysis job returns the overview record.
SELECT * FROM {{complaint_overview}} o
