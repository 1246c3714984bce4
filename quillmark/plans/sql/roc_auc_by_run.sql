-- Exact ROC AUC per run and member, ties counting one half.
WITH lab AS (
  SELECT essay_id, label FROM essay_labels
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY labeled_at DESC) = 1
), sc AS (SELECT DISTINCT * FROM model_scores), oof AS (
  SELECT s.run_id, s.model, s.kind, s.member, s.fold, s.essay_id, s.score, l.label,
         CASE WHEN s.score >= (CASE WHEN s.kind = 'margin' THEN 0.0 ELSE 0.5 END) THEN 1 ELSE 0 END AS prediction
  FROM sc s JOIN lab l USING (essay_id)
  WHERE s.fold IS NOT NULL AND s.score IS NOT NULL AND l.label IN (0, 1)
),
pos AS (SELECT run_id, member, score FROM oof WHERE label = 1),
neg AS (SELECT run_id, member, score FROM oof WHERE label = 0),
counts AS (SELECT run_id, member, sum(label)::BIGINT AS n_pos, sum(1 - label)::BIGINT AS n_neg FROM oof GROUP BY ALL),
good AS (
  SELECT p.run_id, p.member, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS g
  FROM pos p JOIN neg n ON p.run_id = n.run_id AND p.member = n.member GROUP BY ALL
)
SELECT c.run_id, c.member, c.n_pos, c.n_neg,
  CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN g.g / (c.n_pos * c.n_neg) END AS auc
FROM counts c LEFT JOIN good g USING (run_id, member)
