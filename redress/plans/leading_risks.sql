-- First seven emerging risks, largest score last.
SELECT * FROM (SELECT * FROM {{emerging_risks}} r ORDER BY risk_score DESC, product NULLS FIRST, issue NULLS FIRST LIMIT 7) t
ORDER BY risk_score, product DESC NULLS LAST, issue DESC NULLS LAST
