-- Current 0/1 label of every essay that has a training essay row.
WITH cur AS (
  SELECT essay_id, label, labeled_at, count(DISTINCT labeled_at) OVER (PARTITION BY essay_id) AS n
  FROM essay_labels QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY labeled_at DESC) = 1
)
SELECT essay_id, label::INT AS label, labeled_at, n > 1 AS relabeled FROM cur
WHERE label IN (0, 1) AND essay_id IN (SELECT essay_id FROM essays WHERE batch = 'train')
