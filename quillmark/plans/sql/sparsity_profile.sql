-- Rows, width, non-zeros per row and density of the feature vectors by batch.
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
r AS (SELECT c.batch, len(list_filter(v.weights, lambda x: x > 0)) AS nnz FROM valid v JOIN cur c USING (essay_id))
SELECT batch, count(*)::BIGINT AS n_rows, 5000 AS n_columns, avg(nnz) AS mean_nonzero,
  median(nnz)::DOUBLE AS median_nonzero, sum(nnz) / (count(*) * 5000.0) AS density
FROM r GROUP BY batch
