-- Character and word length statistics of every current essay; words are runs of non-whitespace.
WITH cur AS (
  SELECT essay_id, coalesce(text, '') AS text FROM essays WHERE batch IN ('train', 'test')
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY received_at DESC) = 1
), w AS (
  SELECT essay_id, text,
         list_transform(regexp_extract_all(text, '[^\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+'), lambda x: length(x)::DOUBLE) AS lens
  FROM cur
)
SELECT essay_id, length(text)::BIGINT AS n_chars, len(lens)::BIGINT AS n_words,
       CASE WHEN len(lens) > 0 THEN list_avg(lens) ELSE 0 END::DOUBLE AS avg_word_len,
       CASE WHEN len(lens) > 0 THEN list_aggregate(lens, 'stddev_pop') ELSE 0 END::DOUBLE AS std_word_len,
       length(text) / greatest(len(lens), 1)::DOUBLE AS chars_per_word
FROM w
