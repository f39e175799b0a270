-- Every token in line order with the running count of equal tokens.
WITH t AS (
  SELECT line_id, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS f
  FROM word_lines
), u AS (SELECT line_id, generate_subscripts(f, 1) AS pos, f FROM t)
SELECT line_id, pos::INTEGER AS pos, f[pos] AS word,
       count(*) OVER (PARTITION BY f[pos] ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS cnt
FROM u
