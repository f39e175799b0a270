-- Every comma-separated field of every line; trailing empty fields dropped.
WITH s AS (
  SELECT line_id,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM reading_lines
)
SELECT line_id, i::INTEGER AS pos, f[i] AS field FROM (SELECT line_id, f, generate_subscripts(f, 1) AS i FROM s)
