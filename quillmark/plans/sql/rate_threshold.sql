-- Cut-off that makes 54% of each run member's test essays positive, with the labels.
WITH sc AS (SELECT DISTINCT * FROM model_scores), test AS (
  SELECT run_id, model, kind, member, essay_id, score,
         CASE WHEN score >= (CASE WHEN kind = 'margin' THEN 0.0 ELSE 0.5 END) THEN 1 ELSE 0 END AS prediction
  FROM sc WHERE fold IS NULL AND score IS NOT NULL
),
cut AS (SELECT run_id, member, quantile_cont(score, 1 - 0.54) AS threshold FROM test GROUP BY ALL)
SELECT t.run_id, t.member, t.essay_id, c.threshold, CASE WHEN t.score >= c.threshold THEN 1 ELSE 0 END AS label
FROM test t JOIN cut c USING (run_id, member)
