-- At most 6000 current essays with the smallest seeded hash (seed 0).
WITH cur AS (
  SELECT essay_id, prompt_id, batch, coalesce(text, '') AS text, written_at, received_at
  FROM essays WHERE batch IN ('train', 'test')
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY received_at DESC) = 1
)
SELECT essay_id, batch, ('0x' || substr(md5('sample:' || 0 || ':' || essay_id), 1, 13))::BIGINT AS h FROM cur ORDER BY h, essay_id LIMIT 6000
