-- Per-class and averaged precision, recall, F1 and support per run and member.
WITH lab AS (
  SELECT essay_id, label FROM essay_labels
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY labeled_at DESC) = 1
), sc AS (SELECT DISTINCT * FROM model_scores), oof AS (
  SELECT s.run_id, s.model, s.kind, s.member, s.fold, s.essay_id, s.score, l.label,
         CASE WHEN s.score >= (CASE WHEN s.kind = 'margin' THEN 0.0 ELSE 0.5 END) THEN 1 ELSE 0 END AS prediction
  FROM sc s JOIN lab l USING (essay_id)
  WHERE s.fold IS NOT NULL AND s.score IS NOT NULL AND l.label IN (0, 1)
), cnt AS (
  SELECT run_id, member,
         sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END) AS fp,
         sum(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END) AS fn,
         sum(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END) AS tn,
         count(*) AS n
  FROM oof GROUP BY run_id, member
),
m AS (
  SELECT run_id, member, n,
    CASE WHEN tn + fn > 0 THEN tn::DOUBLE / (tn + fn) ELSE 0 END AS p0,
    CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) ELSE 0 END AS r0,
    CASE WHEN 2*tn+fn+fp > 0 THEN 2.0*tn/(2*tn+fn+fp) ELSE 0.0 END AS f0, tn + fp AS s0,
    CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS p1,
    CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS r1,
    CASE WHEN 2*tp+fp+fn > 0 THEN 2.0*tp/(2*tp+fp+fn) ELSE 0.0 END AS f1, tp + fn AS s1,
    (tp + tn)::DOUBLE / n AS acc
  FROM cnt
)
SELECT run_id, member, '0' AS entry, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM m
UNION ALL SELECT run_id, member, '1', p1, r1, f1, s1::BIGINT FROM m
UNION ALL SELECT run_id, member, 'accuracy', NULL, NULL, acc, n::BIGINT FROM m
UNION ALL SELECT run_id, member, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM m
UNION ALL SELECT run_id, member, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
  (f0 * s0 + f1 * s1) / n, n::BIGINT FROM m
