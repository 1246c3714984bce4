-- L2-normalised TF-IDF of every current essay over the training vocabulary (smoothed idf).
WITH cur AS (
  SELECT essay_id, batch, coalesce(text, '') AS text FROM essays WHERE batch IN ('train', 'test')
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY received_at DESC) = 1
), lab AS (
  SELECT essay_id, label FROM essay_labels
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY labeled_at DESC) = 1
), train AS (
  SELECT c.essay_id, c.text FROM cur c JOIN lab l USING (essay_id) WHERE c.batch = 'train' AND l.label IN (0, 1)
), tok AS (
  SELECT essay_id, unnest(regexp_extract_all(lower(text), '[\p{L}'']+')) AS term FROM train
), vocab AS (
  SELECT term, count(DISTINCT essay_id) AS df, row_number() OVER (ORDER BY count(*) DESC, term) AS term_index
  FROM tok GROUP BY term QUALIFY term_index <= 5000
), n AS (SELECT count(*) AS n FROM train),
tf AS (
  SELECT essay_id, term, count(*) AS tf
  FROM (SELECT essay_id, unnest(regexp_extract_all(lower(text), '[\p{L}'']+')) AS term FROM cur) GROUP BY ALL
), raw AS (
  SELECT tf.essay_id, v.term_index, tf.tf * (ln((1 + n.n) / (1 + v.df)) + 1) AS raw FROM tf JOIN vocab v USING (term), n
)
SELECT essay_id, term_index::INT AS term_index, raw / sqrt(sum(raw * raw) OVER (PARTITION BY essay_id)) AS value FROM raw
