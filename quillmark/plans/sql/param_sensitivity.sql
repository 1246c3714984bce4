-- Per model family and setting: spread of mean macro-F1 across setting values against twice the fold noise.
WITH t AS (SELECT DISTINCT * FROM tuning_trials WHERE status = 'ok' AND mean_macro_f1 IS NOT NULL),
l AS (
  SELECT model, mean_macro_f1, 'alpha' AS setting, alpha::VARCHAR AS value FROM t
  UNION ALL SELECT model, mean_macro_f1, 'norm', norm::VARCHAR FROM t
  UNION ALL SELECT model, mean_macro_f1, 'learning_rate', learning_rate::VARCHAR FROM t
  UNION ALL SELECT model, mean_macro_f1, 'reg_lambda', reg_lambda::VARCHAR FROM t
  UNION ALL SELECT model, mean_macro_f1, 'positive_cost', positive_cost::VARCHAR FROM t
  UNION ALL SELECT model, mean_macro_f1, 'num_leaves', num_leaves::VARCHAR FROM t
  UNION ALL SELECT model, mean_macro_f1, 'n_estimators', n_estimators::VARCHAR FROM t
  UNION ALL SELECT model, mean_macro_f1, 'max_features', max_features FROM t
),
g AS (SELECT model, setting, value, avg(mean_macro_f1) AS m FROM l GROUP BY ALL),
s AS (SELECT model, setting, count(*)::BIGINT AS n_values, max(m) - min(m) AS spread FROM g GROUP BY ALL),
p AS (SELECT model, setting FROM l GROUP BY ALL HAVING count(value) > 0),
nz AS (SELECT model, avg(fold_std) AS noise FROM t GROUP BY model)
SELECT s.model, s.setting, s.n_values, s.spread, nz.noise, s.spread > 2 * nz.noise AS matters
FROM s JOIN p USING (model, setting) JOIN nz USING (model)
