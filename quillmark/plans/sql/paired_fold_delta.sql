-- Per-fold macro-F1 difference gbdt minus logreg (member 0), mean, standard error and verdict.
WITH lab AS (
  SELECT essay_id, label FROM essay_labels
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY labeled_at DESC) = 1
), sc AS (SELECT DISTINCT * FROM model_scores), oof AS (
  SELECT s.run_id, s.model, s.kind, s.member, s.fold, s.essay_id, s.score, l.label,
         CASE WHEN s.score >= (CASE WHEN s.kind = 'margin' THEN 0.0 ELSE 0.5 END) THEN 1 ELSE 0 END AS prediction
  FROM sc s JOIN lab l USING (essay_id)
  WHERE s.fold IS NOT NULL AND s.score IS NOT NULL AND l.label IN (0, 1)
),
c AS (
  SELECT model, fold,
    sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END) AS fn,
    sum(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END) AS tn
  FROM oof WHERE member = 0 AND model IN ('gbdt', 'logreg') GROUP BY ALL
), f AS (SELECT model, fold, (CASE WHEN 2*tp+fp+fn > 0 THEN 2.0*tp/(2*tp+fp+fn) ELSE 0.0 END + CASE WHEN 2*tn+fn+fp > 0 THEN 2.0*tn/(2*tn+fn+fp) ELSE 0.0 END) / 2 AS m FROM c),
d AS (SELECT a.m - b.m AS delta FROM f a JOIN f b ON a.fold = b.fold WHERE a.model = 'gbdt' AND b.model = 'logreg'),
s AS (SELECT count(*)::INT AS n_folds, avg(delta) AS mean_delta,
        CASE WHEN count(*) >= 2 THEN stddev_samp(delta) / sqrt(count(*)) END AS se FROM d)
SELECT n_folds, mean_delta, se, CASE WHEN se <> 0 THEN mean_delta / se END AS ratio,
  CASE WHEN abs(mean_delta / nullif(se, 0)) >= 2 THEN 'real' WHEN abs(mean_delta / nullif(se, 0)) >= 1 THEN 'suggestive' ELSE 'noise' END AS verdict
FROM s
