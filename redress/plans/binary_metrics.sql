-- Holdout accuracy, precision, recall and F1 of the stand-in predictions.
SELECT coalesce(CASE WHEN (tp + fp + fn + tn) <> 0 THEN CAST(sign(tp + tn) * ((2 * abs(tp + tn) * 10000 + (tp + fp + fn + tn)) // (2 * (tp + fp + fn + tn))) AS DOUBLE) / 10000 END, 0.0) AS accuracy, coalesce(CASE WHEN (tp + fp) <> 0 THEN CAST(sign(tp) * ((2 * abs(tp) * 10000 + (tp + fp)) // (2 * (tp + fp))) AS DOUBLE) / 10000 END, 0.0) AS precision,
       coalesce(CASE WHEN (tp + fn) <> 0 THEN CAST(sign(tp) * ((2 * abs(tp) * 10000 + (tp + fn)) // (2 * (tp + fn))) AS DOUBLE) / 10000 END, 0.0) AS recall, coalesce(CASE WHEN (2 * tp + fp + fn) <> 0 THEN CAST(sign(2 * tp) * ((2 * abs(2 * tp) * 10000 + (2 * tp + fp + fn)) // (2 * (2 * tp + fp + fn))) AS DOUBLE) / 10000 END, 0.0) AS f1
FROM {{standin_confusion}} c
