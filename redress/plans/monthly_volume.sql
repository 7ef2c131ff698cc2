-- Complaints per month.
SELECT year_month, count(*) AS complaints
FROM {{eligible_complaints}} e
GROUP BY year_month
ORDER BY year_month
