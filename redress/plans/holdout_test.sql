-- Test rows of the fixed holdout.
SELECT * FROM {{label_relief}} l WHERE complaint_id % 5 = 0
