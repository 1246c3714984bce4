-- Each run's tuned cut-off moved to a 0.54 class prior, and the test machine share there.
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
), test AS (
  SELECT run_id, model, kind, member, essay_id, score,
         CASE WHEN score >= (CASE WHEN kind = 'margin' THEN 0.0 ELSE 0.5 END) THEN 1 ELSE 0 END AS prediction
  FROM sc WHERE fold IS NULL AND score IS NOT NULL
), grid AS (SELECT i / 100 AS t FROM range(30, 91) r(i)),
c AS (
  SELECT o.run_id, o.member, g.t,
    sum(CASE WHEN o.label = 1 AND o.score >= g.t THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN o.label = 0 AND o.score >= g.t THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN o.label = 1 AND o.score < g.t THEN 1 ELSE 0 END) AS fn,
    sum(CASE WHEN o.label = 0 AND o.score < g.t THEN 1 ELSE 0 END) AS tn
  FROM oof o CROSS JOIN grid g WHERE o.kind = 'probability' GROUP BY ALL
), f AS (SELECT run_id, member, t, (CASE WHEN 2*tp+fp+fn > 0 THEN 2.0*tp/(2*tp+fp+fn) ELSE 0.0 END + CASE WHEN 2*tn+fn+fp > 0 THEN 2.0*tn/(2*tn+fn+fp) ELSE 0.0 END) / 2 AS macro_f1 FROM c),
best AS (SELECT run_id, member, t FROM f QUALIFY row_number() OVER (PARTITION BY run_id, member ORDER BY macro_f1 DESC, t) = 1),
pr AS (SELECT avg(label::DOUBLE) AS train_prior FROM labelled),
mv AS (
  SELECT b.run_id, b.member, pr.train_prior, 0.54 AS target_prior, b.t AS threshold,
    b.t / (b.t + ((0.54 / (1 - 0.54)) / (pr.train_prior / (1 - pr.train_prior))) * (1 - b.t)) AS moved_threshold
  FROM best b CROSS JOIN pr
)
SELECT m.run_id, m.member, m.train_prior, m.target_prior::DOUBLE AS target_prior, m.threshold, m.moved_threshold,
  (SELECT avg(CASE WHEN x.score >= m.moved_threshold THEN 1.0 ELSE 0.0 END) FROM test x
   WHERE x.run_id = m.run_id AND x.member = m.member AND x.kind = 'probability') AS test_rate
FROM mv m
