-- Per model family: trial counts, worst and best score, and the best trial's settings.
WITH t AS (SELECT DISTINCT * FROM tuning_trials),
b AS (SELECT * FROM t WHERE status = 'ok' AND mean_macro_f1 IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY model ORDER BY mean_macro_f1 DESC, trial_id) = 1),
a AS (SELECT model, count(DISTINCT trial_id)::BIGINT AS n_trials,
        count(DISTINCT CASE WHEN status = 'ok' THEN trial_id END)::BIGINT AS n_ok,
        min(CASE WHEN status = 'ok' THEN mean_macro_f1 END) AS worst_f1,
        max(CASE WHEN status = 'ok' THEN mean_macro_f1 END) AS best_f1,
        sum(fit_seconds) AS total_fit_seconds FROM t GROUP BY model)
SELECT a.model, a.n_trials, a.n_ok, a.worst_f1, a.best_f1, b.trial_id AS best_trial_id, b.alpha, b.norm,
  b.learning_rate, b.reg_lambda, b.positive_cost, b.num_leaves, b.n_estimators, b.max_features, b.threshold,
  a.total_fit_seconds
FROM a LEFT JOIN b USING (model)
