-- Blend weights over cnb, logreg, forest and gbdt (steps of 0.1) with the best out-of-fold macro-F1 at 0.5.
WITH lab AS (
  SELECT essay_id, label FROM essay_labels
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY labeled_at DESC) = 1
), sc AS (SELECT DISTINCT * FROM model_scores), oof AS (
  SELECT s.run_id, s.model, s.kind, s.member, s.fold, s.essay_id, s.score, l.label,
         CASE WHEN s.score >= (CASE WHEN s.kind = 'margin' THEN 0.0 ELSE 0.5 END) THEN 1 ELSE 0 END AS prediction
  FROM sc s JOIN lab l USING (essay_id)
  WHERE s.fold IS NOT NULL AND s.score IS NOT NULL AND l.label IN (0, 1)
),
per AS (
  SELECT essay_id, any_value(label) AS label,
    avg(CASE WHEN model = 'cnb' THEN score END) AS s1, avg(CASE WHEN model = 'logreg' THEN score END) AS s2,
    avg(CASE WHEN model = 'forest' THEN score END) AS s3, avg(CASE WHEN model = 'gbdt' THEN score END) AS s4
  FROM oof WHERE kind = 'probability' GROUP BY essay_id
), rows AS (SELECT * FROM per WHERE s1 IS NOT NULL AND s2 IS NOT NULL AND s3 IS NOT NULL AND s4 IS NOT NULL),
k AS (SELECT i FROM range(0, 11) r(i)),
cand AS (
  SELECT a.i / 10 AS w1, b.i / 10 AS w2, c.i / 10 AS w3, (10 - a.i - b.i - c.i) / 10 AS w4
  FROM k a, k b, k c WHERE a.i + b.i + c.i <= 10
), c AS (
  SELECT w1, w2, w3, w4,
    sum(CASE WHEN label = 1 AND w1*s1 + w2*s2 + w3*s3 + w4*s4 >= 0.5 THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN label = 0 AND w1*s1 + w2*s2 + w3*s3 + w4*s4 >= 0.5 THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN label = 1 AND w1*s1 + w2*s2 + w3*s3 + w4*s4 < 0.5 THEN 1 ELSE 0 END) AS fn,
    sum(CASE WHEN label = 0 AND w1*s1 + w2*s2 + w3*s3 + w4*s4 < 0.5 THEN 1 ELSE 0 END) AS tn
  FROM rows CROSS JOIN cand GROUP BY ALL
), best AS (
  SELECT w1, w2, w3, w4, (CASE WHEN 2*tp+fp+fn > 0 THEN 2.0*tp/(2*tp+fp+fn) ELSE 0.0 END + CASE WHEN 2*tn+fn+fp > 0 THEN 2.0*tn/(2*tn+fn+fp) ELSE 0.0 END) / 2 AS macro_f1 FROM c
  ORDER BY macro_f1 DESC, w1 DESC, w2 DESC, w3 DESC, w4 DESC LIMIT 1
)
SELECT 'cnb' AS model, w1 AS weight, macro_f1 FROM best
UNION ALL SELECT 'logreg', w2, macro_f1 FROM best
UNION ALL SELECT 'forest', w3, macro_f1 FROM best
UNION ALL SELECT 'gbdt', w4, macro_f1 FROM best
