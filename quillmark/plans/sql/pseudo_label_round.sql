-- Labelled essays plus confident gbdt member-0 test scores as half-weight pseudo-labels, per run.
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
t AS (SELECT run_id, essay_id, score FROM test WHERE model = 'gbdt' AND member = 0),
runs AS (SELECT DISTINCT run_id FROM t)
SELECT r.run_id, l.essay_id, l.label::INT AS label, 1.0 AS weight, 'label' AS source FROM runs r CROSS JOIN labelled l
UNION ALL
SELECT run_id, essay_id, CASE WHEN score >= 0.92 THEN 1 ELSE 0 END, 0.5, 'pseudo' FROM t
WHERE (score >= 0.92 OR score <= 0.08) AND essay_id NOT IN (SELECT essay_id FROM labelled)
