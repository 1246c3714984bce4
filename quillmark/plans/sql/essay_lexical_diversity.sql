-- Type-token ratio, hapax share and repeated-bigram rate over ASCII letter-and-apostrophe tokens.
WITH cur AS (
  SELECT essay_id, coalesce(text, '') AS text FROM essays WHERE batch IN ('train', 'test')
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY received_at DESC) = 1
), t AS (
  SELECT essay_id, regexp_extract_all(lower(text), '[a-z'']+') AS toks FROM cur
), counts AS (
  SELECT essay_id, tok, count(*) AS c FROM (SELECT essay_id, unnest(toks) AS tok FROM t) GROUP BY ALL
), per AS (
  SELECT essay_id, count(*) AS n_types, count(*) FILTER (WHERE c = 1) AS n_hapax FROM counts GROUP BY essay_id
), bi AS (
  SELECT essay_id,
         list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1]) AS bigrams
  FROM t
)
SELECT t.essay_id, len(t.toks)::BIGINT AS n_tokens,
       coalesce(per.n_types, 0) / greatest(len(t.toks), 1)::DOUBLE AS type_token_ratio,
       coalesce(per.n_hapax, 0) / greatest(len(t.toks), 1)::DOUBLE AS hapax_ratio,
       CASE WHEN len(t.toks) >= 2 THEN 1 - len(list_distinct(bi.bigrams)) / (len(t.toks) - 1)::DOUBLE ELSE 0 END
         AS repeated_bigram_rate
FROM t LEFT JOIN per USING (essay_id) JOIN bi USING (essay_id)
