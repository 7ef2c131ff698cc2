-- Balanced class weights of the training rows.
SELECT received_relief, count(*) AS train_rows, (SELECT count(*) FROM {{holdout_train}} a) / (2.0 * count(*)) AS weight
FROM {{holdout_train}} t
GROUP BY received_relief
