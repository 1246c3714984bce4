-- The 5000 most frequent letter-and-apostrophe tokens of the labelled training essays (ties by token).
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
), per_term AS (
  SELECT term, count(*) AS cnt, count(DISTINCT essay_id) AS df FROM tok GROUP BY term
)
SELECT row_number() OVER (ORDER BY cnt DESC, term)::INT AS term_index, term, cnt::BIGINT AS count, df::BIGINT AS df
FROM per_term QUALIFY term_index <= 5000
