-- Confusion counts of the stand-in predictions.
SELECT count(*) FILTER (WHERE received_relief = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE received_relief = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE received_relief = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE received_relief = 0 AND prediction = 0) AS tn
FROM {{standin_scores}} s
