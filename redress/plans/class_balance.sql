-- Size, classes and positive rate of the model rows.
SELECT count(*) AS rows, CAST(count(DISTINCT received_relief) AS INTEGER) AS classes,
       CASE WHEN count(*) <> 0 THEN CAST(sign(sum(received_relief)) * ((2 * abs(sum(received_relief)) * 10000 + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS positive_rate
FROM {{label_relief}} l
