-- Per model family: out-of-fold macro-F1, cut-off tuned on fit rows, holdout macro-F1 at that cut-off.
WITH lab AS (
  SELECT essay_id, label FROM essay_labels
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY labeled_at DESC) = 1
), sc AS (SELECT DISTINCT * FROM model_scores), oof AS (
  SELECT s.run_id, s.model, s.kind, s.member, s.fold, s.essay_id, s.score, l.label,
         CASE WHEN s.score >= (CASE WHEN s.kind = 'margin' THEN 0.0 ELSE 0.5 END) THEN 1 ELSE 0 END AS prediction
  FROM sc s JOIN lab l USING (essay_id)
  WHERE s.fold IS NOT NULL AND s.score IS NOT NULL AND l.label IN (0, 1)
), grid AS (SELECT i / 100 AS t FROM range(30, 91) r(i)),
sp AS (SELECT essay_id, any_value(split) AS split FROM frozen_splits GROUP BY essay_id HAVING count(DISTINCT split) = 1),
r AS (SELECT o.*, sp.split FROM oof o JOIN sp USING (essay_id) WHERE o.kind = 'probability' AND o.member = 0),
oofc AS (
  SELECT model, count(DISTINCT run_id) AS n_runs,
    sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END) AS fn,
    sum(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END) AS tn
  FROM r GROUP BY model
), gc AS (
  SELECT model, g.t,
    sum(CASE WHEN label = 1 AND score >= g.t THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN label = 0 AND score >= g.t THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN label = 1 AND score < g.t THEN 1 ELSE 0 END) AS fn,
    sum(CASE WHEN label = 0 AND score < g.t THEN 1 ELSE 0 END) AS tn
  FROM r CROSS JOIN grid g WHERE split = 'fit' GROUP BY ALL
), best AS (
  SELECT model, t, (CASE WHEN 2*tp+fp+fn > 0 THEN 2.0*tp/(2*tp+fp+fn) ELSE 0.0 END + CASE WHEN 2*tn+fn+fp > 0 THEN 2.0*tn/(2*tn+fn+fp) ELSE 0.0 END) / 2 AS f FROM gc
  QUALIFY row_number() OVER (PARTITION BY model ORDER BY f DESC, t) = 1
), hc AS (
  SELECT r.model,
    sum(CASE WHEN label = 1 AND score >= b.t THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN label = 0 AND score >= b.t THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN label = 1 AND score < b.t THEN 1 ELSE 0 END) AS fn,
    sum(CASE WHEN label = 0 AND score < b.t THEN 1 ELSE 0 END) AS tn
  FROM r JOIN best b USING (model) WHERE split = 'holdout' GROUP BY r.model
)
SELECT o.model, o.n_runs::BIGINT AS n_runs, (CASE WHEN 2*o.tp+o.fp+o.fn > 0 THEN 2.0*o.tp/(2*o.tp+o.fp+o.fn) ELSE 0.0 END + CASE WHEN 2*o.tn+o.fn+o.fp > 0 THEN 2.0*o.tn/(2*o.tn+o.fn+o.fp) ELSE 0.0 END) / 2 AS oof_macro_f1,
  b.t AS threshold, b.f AS selection_f1, (CASE WHEN 2*h.tp+h.fp+h.fn > 0 THEN 2.0*h.tp/(2*h.tp+h.fp+h.fn) ELSE 0.0 END + CASE WHEN 2*h.tn+h.fn+h.fp > 0 THEN 2.0*h.tn/(2*h.tn+h.fn+h.fp) ELSE 0.0 END) / 2 AS holdout_macro_f1
FROM oofc o LEFT JOIN best b USING (model) LEFT JOIN hc h USING (model)
