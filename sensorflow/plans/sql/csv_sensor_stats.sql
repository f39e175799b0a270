-- Typed rows per id and mean of known temperatures from the CSV table.
SELECT id, count(*) AS cnt, avg(temp) AS avg_temp FROM (
  SELECT f[1] AS id, CASE WHEN regexp_full_match(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS temp
  FROM (SELECT value, string_split(value, ',') AS f FROM reading_lines)
  WHERE regexp_replace(value, '^\s+|\s+$', '', 'g') <> ''
) GROUP BY id
