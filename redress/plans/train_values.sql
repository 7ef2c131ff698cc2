-- Training feature values in long form.
SELECT 'product' AS feature, 0 AS feature_order, product AS value FROM {{holdout_train}} t0 UNION ALL SELECT 'sub_product' AS feature, 1 AS feature_order, sub_product AS value FROM {{holdout_train}} t1 UNION ALL SELECT 'issue' AS feature, 2 AS feature_order, issue AS value FROM {{holdout_train}} t2 UNION ALL SELECT 'sub_issue' AS feature, 3 AS feature_order, sub_issue AS value FROM {{holdout_train}} t3 UNION ALL SELECT 'company' AS feature, 4 AS feature_order, company AS value FROM {{holdout_train}} t4 UNION ALL SELECT 'state' AS feature, 5 AS feature_order, state AS value FROM {{holdout_train}} t5 UNION ALL SELECT 'submitted_via' AS feature, 6 AS feature_order, submitted_via AS value FROM {{holdout_train}} t6 UNION ALL SELECT 'tags' AS feature, 7 AS feature_order, tags AS value FROM {{holdout_train}} t7
