-- Size, positive rate, conflicting and unknown ids of each part of the stored split.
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
fs AS (SELECT DISTINCT split, fold, essay_id FROM frozen_splits),
per AS (SELECT essay_id, count(DISTINCT split) AS k FROM frozen_splits GROUP BY essay_id)
SELECT fs.split, fs.fold, count(DISTINCT fs.essay_id)::BIGINT AS n_ids,
  count(DISTINCT CASE WHEN l.label IS NOT NULL THEN fs.essay_id END)::BIGINT AS n_labelled,
  avg(l.label::DOUBLE) AS positive_rate,
  count(DISTINCT CASE WHEN per.k > 1 THEN fs.essay_id END)::BIGINT AS n_conflicting,
  count(DISTINCT CASE WHEN l.label IS NULL THEN fs.essay_id END)::BIGINT AS n_unknown
FROM fs JOIN per USING (essay_id) LEFT JOIN labelled l USING (essay_id)
GROUP BY fs.split, fs.fold
