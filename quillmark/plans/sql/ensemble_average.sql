-- Member mean, spread, label at 0.5 and agreement with member 0, per run and test essay.
WITH sc AS (SELECT DISTINCT * FROM model_scores), test AS (
  SELECT run_id, model, kind, member, essay_id, score,
         CASE WHEN score >= (CASE WHEN kind = 'margin' THEN 0.0 ELSE 0.5 END) THEN 1 ELSE 0 END AS prediction
  FROM sc WHERE fold IS NULL AND score IS NOT NULL
)
SELECT run_id, essay_id, count(score)::INT AS n_members, avg(score) AS mean_score, stddev_pop(score) AS spread,
  CASE WHEN avg(score) >= 0.5 THEN 1 ELSE 0 END AS label,
  CASE WHEN max(CASE WHEN member = 0 THEN score END) IS NULL THEN NULL
       ELSE (avg(score) >= 0.5) = (max(CASE WHEN member = 0 THEN score END) >= 0.5) END AS agrees_member0
FROM test WHERE kind = 'probability' GROUP BY run_id, essay_id
