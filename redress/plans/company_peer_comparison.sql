-- Untimely and relief rates per company, beside the mean rates of complaints with the same product and issue.
WITH told AS (
    SELECT company, product, issue, 1 - is_timely AS untimely,
           CASE company_response WHEN 'Closed with explanation' THEN 0 WHEN 'Closed with non-monetary relief' THEN 1
                                 WHEN 'Closed with monetary relief' THEN 1 END AS relief
    FROM {{eligible_complaints}}
), beside AS (
    SELECT *, avg(untimely) OVER (PARTITION BY product, issue) AS peers_untimely,
           avg(relief) OVER (PARTITION BY product, issue) AS peers_relief
    FROM told
), rates AS (
    SELECT company, count(*) AS complaints,
           avg(untimely) AS untimely_rate, avg(peers_untimely) AS expected_untimely_rate,
           avg(relief) AS relief_rate, avg(peers_relief) FILTER (relief IS NOT NULL) AS expected_relief_rate
    FROM beside
    GROUP BY company
    HAVING count(*) >= 100
)
SELECT company, complaints, untimely_rate, expected_untimely_rate, untimely_rate / nullif(expected_untimely_rate, 0) AS untimely_ratio,
       relief_rate, expected_relief_rate, relief_rate / nullif(expected_relief_rate, 0) AS relief_ratio
FROM rates
