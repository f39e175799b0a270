-- Count and mean per sensor and 10-second window, readings behind the watermark dropped.
SELECT id, window_end, count(*) AS cnt, avg(temp) AS avg_temp FROM (
  SELECT id, temp, ts - (ts % 10 + 10) % 10 + 10 AS window_end,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
) WHERE wm IS NULL OR wm < window_end GROUP BY id, window_end
