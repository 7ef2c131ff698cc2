-- Complaint numbers on two or more lines, valid or not.
SELECT complaint_id, count(*) AS copies
FROM {{parse_ids}} i
WHERE complaint_id IS NOT NULL
GROUP BY complaint_id
HAVING count(*) > 1
