-- Presence vectors: terms with a positive weight, each weighted 1.
WITH vv AS (
  SELECT essay_id, any_value(term_ids) AS term_ids, any_value(weights) AS weights
  FROM essay_vectors GROUP BY essay_id
), valid AS (
  SELECT * FROM vv
  WHERE len(term_ids) = len(weights)
    AND coalesce(list_bool_and(list_transform(term_ids, lambda x: x IS NOT NULL AND x BETWEEN 1 AND 5000)), true)
    AND coalesce(list_bool_and(list_transform(weights, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x) AND x >= 0)), true)
    AND (len(term_ids) < 2 OR list_bool_and(list_transform(range(2, len(term_ids) + 1), lambda i: term_ids[i] > term_ids[i - 1])))
)
SELECT essay_id, [t[1] for t in list_zip(term_ids, weights) if t[2] > 0] AS term_ids,
  [1.0::FLOAT for t in list_zip(term_ids, weights) if t[2] > 0] AS weights
FROM valid WHERE essay_id IN (SELECT essay_id FROM essays)
