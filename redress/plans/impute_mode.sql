-- Most frequent training value per feature, ties to the smallest.
SELECT f.feature, m.value AS fill_value FROM (SELECT DISTINCT feature, feature_order FROM {{train_values}} a) f
LEFT JOIN (
  SELECT feature, value FROM (SELECT feature, value, count(*) AS n FROM {{train_values}} b WHERE value IS NOT NULL GROUP BY feature, value)
  QUALIFY row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) = 1
) m USING (feature)
