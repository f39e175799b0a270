-- Readings at least 10 degrees above or below both neighbours in event-time order, late ones and copies left out.
WITH r AS (
  SELECT seq, id, ts, temp,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)::HUGEINT - 2 AS wm
  FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
), kept AS (
  SELECT min(seq) AS seq, id, ts, temp FROM r WHERE wm IS NULL OR ts > wm GROUP BY id, ts, temp
), n AS (
  SELECT *, lag(temp) OVER w AS prev_temp, lead(temp) OVER w AS next_temp FROM kept WINDOW w AS (PARTITION BY id ORDER BY ts, seq)
)
SELECT seq, id, ts, temp, prev_temp, next_temp FROM n
WHERE (temp > prev_temp AND temp > next_temp AND temp - prev_temp >= 10 AND temp - next_temp >= 10)
   OR (temp < prev_temp AND temp < next_temp AND prev_temp - temp >= 10 AND next_temp - temp >= 10)
