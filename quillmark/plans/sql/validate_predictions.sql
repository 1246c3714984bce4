-- Each run member's test labels checked against the submission template.
WITH rows AS (
  SELECT DISTINCT * FROM model_scores WHERE fold IS NULL
), lab AS (
  SELECT run_id, member, essay_id,
    CASE WHEN score IS NULL THEN NULL WHEN score >= (CASE WHEN kind = 'margin' THEN 0.0 ELSE 0.5 END) THEN 1 ELSE 0 END AS label
  FROM rows
), tmpl AS (SELECT DISTINCT essay_id FROM submission_template),
runs AS (SELECT DISTINCT run_id, member FROM lab),
per AS (SELECT run_id, member, essay_id, count(*) AS copies FROM lab GROUP BY ALL)
SELECT *, (n_missing = 0 AND n_extra = 0 AND n_repeated = 0 AND n_invalid_label = 0 AND n_rows = n_template) AS ok
FROM (
SELECT r.run_id, r.member,
  (SELECT count(*) FROM lab l WHERE l.run_id = r.run_id AND l.member = r.member)::BIGINT AS n_rows,
  (SELECT count(*) FROM tmpl)::BIGINT AS n_template,
  (SELECT count(*) FROM tmpl t WHERE NOT EXISTS (SELECT 1 FROM per p WHERE p.run_id = r.run_id AND p.member = r.member AND p.essay_id = t.essay_id))::BIGINT AS n_missing,
  (SELECT count(*) FROM per p WHERE p.run_id = r.run_id AND p.member = r.member AND p.essay_id NOT IN (SELECT essay_id FROM tmpl))::BIGINT AS n_extra,
  (SELECT count(*) FROM per p WHERE p.run_id = r.run_id AND p.member = r.member AND p.copies > 1)::BIGINT AS n_repeated,
  (SELECT count(*) FROM lab l WHERE l.run_id = r.run_id AND l.member = r.member AND (l.label IS NULL OR l.label NOT IN (0, 1)))::BIGINT AS n_invalid_label,
  (SELECT avg(l.label::DOUBLE) FROM lab l WHERE l.run_id = r.run_id AND l.member = r.member AND l.label IN (0, 1)) AS positive_rate
FROM runs r
)
