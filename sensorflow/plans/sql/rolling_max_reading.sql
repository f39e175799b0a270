-- For every valid reading, the sensor's hottest reading so far (lowest seq on a tie).
SELECT seq, id, best.ts AS max_ts, best.t AS max_temp FROM (
  SELECT seq, id, max({'t': temp, 'n': -seq, 'ts': ts}) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS best
  FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
)
