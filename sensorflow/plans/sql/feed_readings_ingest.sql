-- Readings of the device feed with millisecond and second timestamps.
WITH p AS (
  SELECT line_id, f[1] AS id, CASE WHEN regexp_full_match(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT) END AS ts_ms, CASE WHEN regexp_full_match(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS temp
  FROM (SELECT line_id, origin, value, string_split(value, ',') AS f FROM reading_lines WHERE origin = 'feed')
  WHERE len(f) >= 3
)
SELECT line_id, id, ts_ms, floor(ts_ms / 1000.0)::BIGINT AS ts, temp FROM p WHERE ts_ms IS NOT NULL AND temp IS NOT NULL
