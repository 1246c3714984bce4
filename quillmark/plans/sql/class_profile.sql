-- Mean and median of every term weight by class over the labelled essays, zeros included.
WITH vv AS (
  SELECT essay_id, any_value(term_ids) AS term_ids, any_value(weights) AS weights
  FROM essay_vectors GROUP BY essay_id
), valid AS (
  SELECT * FROM vv
  WHERE len(term_ids) = len(weights)
    AND coalesce(list_bool_and(list_transform(term_ids, lambda x: x IS NOT NULL AND x BETWEEN 1 AND 5000)), true)
    AND coalesce(list_bool_and(list_transform(weights, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x) AND x >= 0)), true)
    AND (len(term_ids) < 2 OR list_bool_and(list_transform(range(2, len(term_ids) + 1), lambda i: term_ids[i] > term_ids[i - 1])))
), lab AS (
  SELECT essay_id, label FROM essay_labels
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY labeled_at DESC) = 1
), cur AS (
  SELECT essay_id, prompt_id, batch, coalesce(text, '') AS text, written_at, received_at
  FROM essays WHERE batch IN ('train', 'test')
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY received_at DESC) = 1
), labelled AS (
  SELECT c.essay_id, l.label FROM cur c JOIN lab l USING (essay_id)
  WHERE c.batch = 'train' AND l.label IN (0, 1)
),
rows AS (SELECT v.essay_id, l.label, v.term_ids, v.weights FROM valid v JOIN labelled l USING (essay_id)),
sizes AS (SELECT label, count(*) AS n FROM rows GROUP BY label),
long AS (SELECT label, unnest(term_ids) AS term_id, unnest(weights)::DOUBLE AS value FROM rows),
pos AS (SELECT term_id, label, value FROM long WHERE value > 0),
terms AS (SELECT i::INT AS term_id FROM range(1, 5001) r(i)),
grid AS (SELECT t.term_id, s.label, s.n FROM terms t CROSS JOIN sizes s),
st AS (SELECT term_id, label, count(*) AS nnz, sum(value) AS total FROM pos GROUP BY ALL),
rk AS (SELECT term_id, label, value, row_number() OVER (PARTITION BY term_id, label ORDER BY value) AS r FROM pos),
b AS (SELECT g.term_id, g.label, g.n, coalesce(st.nnz, 0) AS nnz, coalesce(st.total, 0) AS total,
        (g.n - 1) // 2 - (g.n - coalesce(st.nnz, 0)) + 1 AS r_lo, g.n // 2 - (g.n - coalesce(st.nnz, 0)) + 1 AS r_hi
      FROM grid g LEFT JOIN st USING (term_id, label))
SELECT b.term_id, b.label::INT AS label, b.n::BIGINT AS n_rows, b.total / b.n AS mean,
  (coalesce((SELECT value FROM rk WHERE rk.term_id = b.term_id AND rk.label = b.label AND rk.r = b.r_lo), 0)
   + coalesce((SELECT value FROM rk WHERE rk.term_id = b.term_id AND rk.label = b.label AND rk.r = b.r_hi), 0)) / 2 AS median
FROM b
