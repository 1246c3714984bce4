-- Top 5 finished trials per model family with the gap to the next-ranked trial and the spread.
WITH t AS (SELECT DISTINCT * FROM tuning_trials WHERE status = 'ok' AND mean_macro_f1 IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY mean_macro_f1 DESC, trial_id) AS rk,
        mean_macro_f1 - lead(mean_macro_f1) OVER (PARTITION BY model ORDER BY mean_macro_f1 DESC, trial_id) AS gap FROM t),
k AS (SELECT * FROM r WHERE rk <= 5)
SELECT model, rk::INT AS rank, trial_id, run_id, mean_macro_f1, fold_std, gap,
  max(mean_macro_f1) OVER (PARTITION BY model) - min(mean_macro_f1) OVER (PARTITION BY model) AS spread
FROM k
