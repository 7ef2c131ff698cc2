-- The overview read back from JSON, dates as text.
SELECT complaints, companies, products, timely_pct, narrative_pct,
       strftime(min_date, '%Y-%m-%d') AS min_date, strftime(max_date, '%Y-%m-%d') AS max_date
FROM {{complaint_overview}} o
