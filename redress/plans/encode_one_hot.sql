-- Vocabulary of filled training values with frequent and pooled indicators.
SELECT feature, value, train_rows,
       CASE WHEN train_rows >= 20 THEN feature || '_' || value ELSE feature || '_infrequent' END AS indicator
FROM (
  SELECT v.feature, coalesce(v.value, m.fill_value) AS value, count(*) AS train_rows
  FROM {{train_values}} v JOIN {{impute_mode}} m USING (feature)
  WHERE m.fill_value IS NOT NULL
  GROUP BY 1, 2
) c
