-- Per-class and averaged precision, recall, F1 and support of the stand-in predictions.
WITH m AS (
  SELECT *, CASE WHEN p0 + r0 <> 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
            CASE WHEN p1 + r1 <> 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1
  FROM (
    SELECT CASE WHEN tn + fn <> 0 THEN tn::DOUBLE / (tn + fn) ELSE 0.0 END AS p0,
           CASE WHEN tn + fp <> 0 THEN tn::DOUBLE / (tn + fp) ELSE 0.0 END AS r0,
           CASE WHEN tp + fp <> 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS p1,
           CASE WHEN tp + fn <> 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS r1,
           (tn + fp)::DOUBLE AS s0, (tp + fn)::DOUBLE AS s1,
           CASE WHEN tp + fp + fn + tn <> 0 THEN (tp + tn)::DOUBLE / (tp + fp + fn + tn) ELSE 0.0 END AS acc
    FROM {{standin_confusion}} c
  ) q
)
SELECT label, precision, recall, f1_score, support FROM (
  SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1_score, s0 AS support FROM m
  UNION ALL SELECT '1', p1, r1, f1, s1 FROM m
  UNION ALL SELECT 'accuracy', acc, acc, acc, acc FROM m
  UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM m
  UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
                   (f0 * s0 + f1 * s1) / (s0 + s1), s0 + s1 FROM m
) report_rows
