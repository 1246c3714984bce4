-- Class counts with balanced weights and the positive weight ratio.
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
),
c AS (SELECT sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS n0, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS n1 FROM labelled)
SELECT 0 AS label, n0::BIGINT AS n_label, CASE WHEN n0 > 0 THEN (n0 + n1) / (2.0 * n0) END AS balanced_weight,
  CASE WHEN n1 > 0 THEN n0::DOUBLE / n1 END AS pos_weight FROM c
UNION ALL
SELECT 1, n1::BIGINT, CASE WHEN n1 > 0 THEN (n0 + n1) / (2.0 * n1) END, CASE WHEN n1 > 0 THEN n0::DOUBLE / n1 END FROM c
