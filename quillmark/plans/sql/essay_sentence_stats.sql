-- Sentences split at runs of . ! ? followed by one whitespace character; lengths in whitespace-separated words.
WITH cur AS (
  SELECT essay_id, coalesce(text, '') AS text FROM essays WHERE batch IN ('train', 'test')
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY received_at DESC) = 1
), s AS (
  SELECT essay_id,
         list_filter(regexp_split_to_array(text, '[.!?]+[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]'), lambda p: regexp_matches(p, '[^\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]')) AS sents
  FROM cur
), l AS (
  SELECT essay_id, list_transform(sents, lambda p: len(regexp_extract_all(p, '[^\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+'))::DOUBLE) AS lens FROM s
)
SELECT essay_id, len(lens)::BIGINT AS n_sentences,
       CASE WHEN len(lens) > 0 THEN list_avg(lens) ELSE 0 END::DOUBLE AS mean_sent_len,
       CASE WHEN len(lens) > 0 THEN list_aggregate(lens, 'stddev_pop') ELSE 0 END::DOUBLE AS std_sent_len,
       coalesce(list_max(lens), 0)::BIGINT AS max_sent_len
FROM l
