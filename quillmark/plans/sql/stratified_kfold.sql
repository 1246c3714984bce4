-- Seeded stratified 5-fold assignment (seed 42) of the labelled essays.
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
)
SELECT essay_id, label, ((row_number() OVER (PARTITION BY label ORDER BY ('0x' || substr(md5('fold:' || 42 || ':' || essay_id), 1, 13))::BIGINT, essay_id) - 1) % 5)::INT AS fold
FROM labelled
