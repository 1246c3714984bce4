-- Test machine share corrected by out-of-fold TPR and FPR, and the FPR a 0.54 prior implies.
WITH lab AS (
  SELECT essay_id, label FROM essay_labels
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY labeled_at DESC) = 1
), sc AS (SELECT DISTINCT * FROM model_scores), oof AS (
  SELECT s.run_id, s.model, s.kind, s.member, s.fold, s.essay_id, s.score, l.label,
         CASE WHEN s.score >= (CASE WHEN s.kind = 'margin' THEN 0.0 ELSE 0.5 END) THEN 1 ELSE 0 END AS prediction
  FROM sc s JOIN lab l USING (essay_id)
  WHERE s.fold IS NOT NULL AND s.score IS NOT NULL AND l.label IN (0, 1)
), test AS (
  SELECT run_id, model, kind, member, essay_id, score,
         CASE WHEN score >= (CASE WHEN kind = 'margin' THEN 0.0 ELSE 0.5 END) THEN 1 ELSE 0 END AS prediction
  FROM sc WHERE fold IS NULL AND score IS NOT NULL
), cnt AS (
  SELECT run_id, member,
         sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END) AS fp,
         sum(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END) AS fn,
         sum(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END) AS tn,
         count(*) AS n
  FROM oof GROUP BY run_id, member
),
r AS (SELECT run_id, member, CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS tpr,
        CASE WHEN fp + tn > 0 THEN fp::DOUBLE / (fp + tn) END AS fpr FROM cnt),
t AS (SELECT run_id, member, avg(prediction::DOUBLE) AS rate FROM test GROUP BY ALL)
SELECT run_id, member, tpr, fpr, rate,
  CASE WHEN tpr <> fpr THEN (rate - fpr) / (tpr - fpr) END AS prior,
  (rate - 0.54 * tpr) / (1 - 0.54) AS implied_fpr
FROM r JOIN t USING (run_id, member)
