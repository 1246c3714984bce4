-- Out-of-fold confusion counts per run and member, all four cells.
WITH lab AS (
  SELECT essay_id, label FROM essay_labels
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY labeled_at DESC) = 1
), sc AS (SELECT DISTINCT * FROM model_scores), oof AS (
  SELECT s.run_id, s.model, s.kind, s.member, s.fold, s.essay_id, s.score, l.label,
         CASE WHEN s.score >= (CASE WHEN s.kind = 'margin' THEN 0.0 ELSE 0.5 END) THEN 1 ELSE 0 END AS prediction
  FROM sc s JOIN lab l USING (essay_id)
  WHERE s.fold IS NOT NULL AND s.score IS NOT NULL AND l.label IN (0, 1)
), runs AS (SELECT DISTINCT run_id, member FROM oof),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(label, prediction))
SELECT r.run_id, r.member, c.label, c.prediction, count(o.essay_id)::BIGINT AS n
FROM runs r CROSS JOIN cells c
LEFT JOIN oof o ON o.run_id = r.run_id AND o.member = r.member AND o.label = c.label AND o.prediction = c.prediction
GROUP BY ALL
