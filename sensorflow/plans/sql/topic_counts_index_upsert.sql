-- Parsed records of topic sensor counted per id.
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", value FROM topic_records WHERE topic = 'sensor'),
p AS (SELECT f[1] AS id, CASE WHEN regexp_full_match(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT) END AS timestamp, CASE WHEN regexp_full_match(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS temp
      FROM (SELECT string_split(decode(value), ',') AS f FROM r WHERE value IS NOT NULL) WHERE len(f) >= 3)
SELECT id, count(*) AS count FROM p WHERE timestamp IS NOT NULL AND temp IS NOT NULL GROUP BY id
