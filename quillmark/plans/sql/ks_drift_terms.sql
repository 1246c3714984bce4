-- Kolmogorov-Smirnov distance between training and test essays for every term weight.
WITH vv AS (
  SELECT essay_id, any_value(term_ids) AS term_ids, any_value(weights) AS weights
  FROM essay_vectors GROUP BY essay_id
), valid AS (
  SELECT * FROM vv
  WHERE len(term_ids) = len(weights)
    AND coalesce(list_bool_and(list_transform(term_ids, lambda x: x IS NOT NULL AND x BETWEEN 1 AND 5000)), true)
    AND coalesce(list_bool_and(list_transform(weights, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x) AND x >= 0)), true)
    AND (len(term_ids) < 2 OR list_bool_and(list_transform(range(2, len(term_ids) + 1), lambda i: term_ids[i] > term_ids[i - 1])))
), cur AS (
  SELECT essay_id, prompt_id, batch, coalesce(text, '') AS text, written_at, received_at
  FROM essays WHERE batch IN ('train', 'test')
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY received_at DESC) = 1
),
rows AS (SELECT v.*, CASE WHEN c.batch = 'train' THEN 0 ELSE 1 END AS side FROM valid v JOIN cur c USING (essay_id)),
sizes AS (SELECT sum(CASE WHEN side = 0 THEN 1 ELSE 0 END) AS n0, sum(CASE WHEN side = 1 THEN 1 ELSE 0 END) AS n1 FROM rows),
long AS (SELECT side, unnest(term_ids) AS term_id, unnest(weights)::DOUBLE AS value FROM rows),
nzv AS (SELECT term_id, value, sum(CASE WHEN side = 0 THEN 1 ELSE 0 END) AS c0, sum(CASE WHEN side = 1 THEN 1 ELSE 0 END) AS c1
        FROM long WHERE value <> 0 GROUP BY ALL),
terms AS (SELECT i::INT AS term_id FROM range(1, 5001) r(i)),
zeros AS (SELECT t.term_id, 0.0 AS value, s.n0 - coalesce(sum(c0), 0) AS c0, s.n1 - coalesce(sum(c1), 0) AS c1
          FROM terms t CROSS JOIN sizes s LEFT JOIN nzv USING (term_id) GROUP BY t.term_id, s.n0, s.n1),
allv AS (SELECT term_id, value, sum(c0) AS c0, sum(c1) AS c1 FROM (SELECT * FROM nzv UNION ALL SELECT * FROM zeros) GROUP BY ALL),
cdf AS (SELECT term_id, sum(c0) OVER w / greatest((SELECT n0 FROM sizes), 1) AS f0,
               sum(c1) OVER w / greatest((SELECT n1 FROM sizes), 1) AS f1
        FROM allv WINDOW w AS (PARTITION BY term_id ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT term_id, (SELECT n0 FROM sizes)::BIGINT AS n_train, (SELECT n1 FROM sizes)::BIGINT AS n_test, max(abs(f0 - f1)) AS ks
FROM cdf GROUP BY term_id
