-- Twelve most frequent known issues.
SELECT issue, count(*) AS complaints FROM {{eligible_complaints}} e
WHERE issue IS NOT NULL
GROUP BY issue ORDER BY complaints DESC, issue LIMIT 12
