-- Each valid reading against its 5-second window under a 2-second watermark and 60 s lateness.
WITH r AS (
  SELECT seq, id, ts, ts - (ts % 5 + 5) % 5 + 5 AS window_end,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
)
SELECT seq, id, ts, window_end,
       CASE WHEN wm IS NULL OR wm < window_end THEN 'on_time'
            WHEN wm < window_end + 60 THEN 'late_update' ELSE 'too_late' END AS status
FROM r
