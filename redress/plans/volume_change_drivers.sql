-- The 25 groups with the largest change in volume, for every combination of product, issue, company and state.
WITH received AS (
    SELECT product, issue, company, state,
           date_received > newest - 90 AS recent
    FROM {{eligible_complaints}}, (SELECT max(date_received) AS newest FROM {{eligible_complaints}})
    WHERE date_received > newest - 180
), grouped AS (
    SELECT concat_ws(',', CASE WHEN grouping(product) = 0 THEN 'product' END, CASE WHEN grouping(issue) = 0 THEN 'issue' END,
                     CASE WHEN grouping(company) = 0 THEN 'company' END, CASE WHEN grouping(state) = 0 THEN 'state' END) AS dimensions,
           product, issue, company, state,
           count(*) FILTER (recent) AS recent_90d,
           count(*) FILTER (NOT recent) AS prior_90d
    FROM received
    GROUP BY CUBE (product, issue, company, state)
), ranked AS (
    SELECT *, recent_90d - prior_90d AS change,
           row_number() OVER (PARTITION BY dimensions ORDER BY abs(recent_90d - prior_90d) DESC, product NULLS FIRST,
                              issue NULLS FIRST, company NULLS FIRST, state NULLS FIRST) AS position
    FROM grouped
    WHERE dimensions <> '' AND recent_90d <> prior_90d
)
SELECT dimensions, position, product, issue, company, state, recent_90d, prior_90d, change,
       sign(change) * ((20000 * abs(change) + total) // (2 * total)) / 100.0 AS growth_points
FROM ranked, (SELECT nullif(count(*) FILTER (NOT recent), 0) AS total FROM received)
WHERE position <= 25
