-- One row per trial with the number of rows that carried it.
SELECT trial_id, any_value(run_id) AS run_id, any_value(model) AS model, any_value(trial) AS trial,
  any_value(alpha) AS alpha, any_value(norm) AS norm, any_value(learning_rate) AS learning_rate,
  any_value(reg_lambda) AS reg_lambda, any_value(positive_cost) AS positive_cost, any_value(num_leaves) AS num_leaves,
  any_value(n_estimators) AS n_estimators, any_value(max_features) AS max_features,
  any_value(mean_macro_f1) AS mean_macro_f1, any_value(fold_std) AS fold_std, any_value(threshold) AS threshold,
  any_value(fit_seconds) AS fit_seconds, any_value(nodes) AS nodes, any_value(status) AS status,
  any_value(started_at) AS started_at, count(*)::INT AS n_copies
FROM tuning_trials GROUP BY trial_id
