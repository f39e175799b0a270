-- Count and mean over each kept reading and the two before it in (ts, seq) order.
WITH k AS (
  SELECT seq, id, ts, temp FROM (
    SELECT seq, id, ts, temp, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
    FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
  ) WHERE wm IS NULL OR ts > wm
)
SELECT seq, id, ts, count(*) OVER w AS cnt, avg(temp) OVER w AS avg_temp
FROM k WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
