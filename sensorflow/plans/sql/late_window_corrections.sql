-- Windows whose coldest reading differs between the readings in time and all readings.
WITH r AS (
  SELECT seq, id, ts, temp, ts - (ts % 5 + 5) % 5 + 5 AS window_end,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
), w AS (
  SELECT id, window_end, min({'t': temp, 'o': seq, 'ts': ts}) AS new,
         min({'t': temp, 'o': seq, 'ts': ts}) FILTER (wm IS NULL OR wm < window_end + 60) AS old
  FROM r GROUP BY ALL
)
SELECT id, window_end, old.t AS old_temp, new.o AS seq, new.ts AS ts, new.t AS temp
FROM w WHERE old.o IS DISTINCT FROM new.o
