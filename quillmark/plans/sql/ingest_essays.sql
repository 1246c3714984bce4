-- Current version of every essay with usability and the number of versions.
WITH ok AS (SELECT * FROM essays WHERE batch IN ('train', 'test')),
v AS (SELECT essay_id, count(DISTINCT received_at)::INT AS versions FROM ok GROUP BY essay_id),
cur AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY received_at DESC) = 1)
SELECT c.essay_id, c.prompt_id, c.batch, coalesce(c.text, '') AS text, c.written_at, c.received_at,
  regexp_matches(coalesce(c.text, ''), '[^\t\n\x{0B}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') AS usable,
  v.versions
FROM cur c JOIN v USING (essay_id)
