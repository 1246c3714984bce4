-- Out-of-fold macro-F1 per run and member on all essays and on the longest 30% (by words).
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
), sc AS (SELECT DISTINCT * FROM model_scores), oof AS (
  SELECT s.run_id, s.model, s.kind, s.member, s.fold, s.essay_id, s.score, l.label,
         CASE WHEN s.score >= (CASE WHEN s.kind = 'margin' THEN 0.0 ELSE 0.5 END) THEN 1 ELSE 0 END AS prediction
  FROM sc s JOIN lab l USING (essay_id)
  WHERE s.fold IS NOT NULL AND s.score IS NOT NULL AND l.label IN (0, 1)
),
nw AS (SELECT essay_id, len(regexp_extract_all(text, '[^\t\n\x{0B}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS n_words FROM cur),
cut AS (SELECT quantile_cont(n_words, 0.70) AS cut FROM labelled JOIN nw USING (essay_id)),
r AS (
  SELECT o.*, 'all' AS slice FROM oof o JOIN nw USING (essay_id)
  UNION ALL SELECT o.*, 'long' FROM oof o JOIN nw USING (essay_id), cut WHERE nw.n_words >= cut.cut
), c AS (
  SELECT run_id, member, slice, count(*) AS n,
    sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END) AS fn,
    sum(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END) AS tn
  FROM r GROUP BY ALL
)
SELECT run_id, member, slice, n::BIGINT AS n_rows, (CASE WHEN 2*tp+fp+fn > 0 THEN 2.0*tp/(2*tp+fp+fn) ELSE 0.0 END + CASE WHEN 2*tn+fn+fp > 0 THEN 2.0*tn/(2*tn+fn+fp) ELSE 0.0 END) / 2 AS macro_f1 FROM c
