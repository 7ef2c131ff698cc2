-- Exact ROC AUC of the stand-in scores, ties counted half.
SELECT CASE WHEN p * n <> 0 THEN CAST(sign(u2) * ((2 * abs(u2) * 10000 + 2 * p * n) // (4 * p * n)) AS DOUBLE) / 10000 END AS roc_auc
FROM (
  SELECT sum(pos * (2 * (neg_upto - neg) + neg))::HUGEINT AS u2, sum(pos)::HUGEINT AS p, sum(neg)::HUGEINT AS n
  FROM (
    SELECT pos, neg, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS neg_upto
    FROM (SELECT score, count(*) FILTER (WHERE received_relief = 1) AS pos, count(*) FILTER (WHERE received_relief <> 1) AS neg
          FROM {{standin_scores}} s GROUP BY score)
  )
)
