-- Valid readings whose 5-second window expired beyond 60 s of lateness.
SELECT seq, id, ts, temp FROM (
  SELECT seq, id, ts, temp, ts - (ts % 5 + 5) % 5 + 5 AS window_end,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
) WHERE wm >= window_end + 60
