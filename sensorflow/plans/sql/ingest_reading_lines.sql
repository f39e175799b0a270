-- Typed readings from every raw line that parses; feed timestamps are milliseconds.
WITH p AS (
  SELECT line_id, origin, f[1] AS id, CASE WHEN regexp_full_match(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT) END AS ts_raw, CASE WHEN regexp_full_match(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS temp
  FROM (SELECT line_id, origin, value, string_split(value, ',') AS f FROM reading_lines)
  WHERE len(f) >= 3 AND trim(value) <> ''
)
SELECT line_id, id, CASE WHEN origin = 'feed' THEN floor(ts_raw / 1000.0)::BIGINT ELSE ts_raw END AS ts, temp
FROM p WHERE ts_raw IS NOT NULL AND temp IS NOT NULL
