-- Best out-of-fold macro-F1 cut-off among i/100, i = 30..90, per probability-scored run and member.
WITH lab AS (
  SELECT essay_id, label FROM essay_labels
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY labeled_at DESC) = 1
), sc AS (SELECT DISTINCT * FROM model_scores), oof AS (
  SELECT s.run_id, s.model, s.kind, s.member, s.fold, s.essay_id, s.score, l.label,
         CASE WHEN s.score >= (CASE WHEN s.kind = 'margin' THEN 0.0 ELSE 0.5 END) THEN 1 ELSE 0 END AS prediction
  FROM sc s JOIN lab l USING (essay_id)
  WHERE s.fold IS NOT NULL AND s.score IS NOT NULL AND l.label IN (0, 1)
), grid AS (SELECT i / 100 AS t FROM range(30, 91) r(i)),
c AS (
  SELECT o.run_id, o.member, g.t,
    sum(CASE WHEN o.label = 1 AND o.score >= g.t THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN o.label = 0 AND o.score >= g.t THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN o.label = 1 AND o.score < g.t THEN 1 ELSE 0 END) AS fn,
    sum(CASE WHEN o.label = 0 AND o.score < g.t THEN 1 ELSE 0 END) AS tn
  FROM oof o CROSS JOIN grid g WHERE o.kind = 'probability' GROUP BY ALL
), f AS (SELECT run_id, member, t, (CASE WHEN 2*tp+fp+fn > 0 THEN 2.0*tp/(2*tp+fp+fn) ELSE 0.0 END + CASE WHEN 2*tn+fn+fp > 0 THEN 2.0*tn/(2*tn+fn+fp) ELSE 0.0 END) / 2 AS macro_f1 FROM c)
SELECT run_id, member, t AS threshold, macro_f1 FROM f
QUALIFY row_number() OVER (PARTITION BY run_id, member ORDER BY macro_f1 DESC, t) = 1
