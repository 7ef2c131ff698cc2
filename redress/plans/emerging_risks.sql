-- The 25 highest emerging-risk scores.
SELECT * FROM {{risk_score}} s
ORDER BY risk_score DESC, product NULLS FIRST, issue NULLS FIRST
LIMIT 25
