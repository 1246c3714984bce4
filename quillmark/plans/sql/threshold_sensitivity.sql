-- Machine share of test essays at each listed cut-off per probability-scored run and member.
WITH sc AS (SELECT DISTINCT * FROM model_scores), test AS (
  SELECT run_id, model, kind, member, essay_id, score,
         CASE WHEN score >= (CASE WHEN kind = 'margin' THEN 0.0 ELSE 0.5 END) THEN 1 ELSE 0 END AS prediction
  FROM sc WHERE fold IS NULL AND score IS NOT NULL
),
cuts AS (SELECT * FROM (VALUES (0.50), (0.55), (0.58), (0.59), (0.60), (0.61), (0.65)) v(cutoff))
SELECT run_id, member, cutoff::DOUBLE AS cutoff, count(*)::BIGINT AS n_rows,
  avg(CASE WHEN score >= cutoff THEN 1.0 ELSE 0.0 END) AS positive_rate
FROM test CROSS JOIN cuts WHERE kind = 'probability' GROUP BY ALL
