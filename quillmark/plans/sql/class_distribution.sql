-- Label counts and shares of the training labels and of each run's test predictions.
WITH lab AS (
  SELECT essay_id, label FROM essay_labels
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY labeled_at DESC) = 1
), cur AS (
  SELECT essay_id, prompt_id, batch, coalesce(text, '') AS text, written_at, received_at
  FROM essays WHERE batch IN ('train', 'test')
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY received_at DESC) = 1
), labelled AS (
  SELECT c.essay_id, l.label FROM cur c JOIN lab l USING (essay_id)
  WHERE c.batch = 'train' AND l.label IN (0, 1)
), sc AS (SELECT DISTINCT * FROM model_scores), test AS (
  SELECT run_id, model, kind, member, essay_id, score,
         CASE WHEN score >= (CASE WHEN kind = 'margin' THEN 0.0 ELSE 0.5 END) THEN 1 ELSE 0 END AS prediction
  FROM sc WHERE fold IS NULL AND score IS NOT NULL
),
src AS (
  SELECT 'labels' AS source, label FROM labelled
  UNION ALL SELECT run_id || '/' || member::VARCHAR, prediction FROM test
),
tot AS (SELECT source, count(*) AS total FROM src GROUP BY source),
cells AS (SELECT source, l AS label FROM tot CROSS JOIN (VALUES (0), (1)) v(l))
SELECT c.source, c.label, count(s.label)::BIGINT AS n, count(s.label)::DOUBLE / t.total AS share
FROM cells c JOIN tot t USING (source) LEFT JOIN src s ON s.source = c.source AND s.label = c.label
GROUP BY c.source, c.label, t.total
