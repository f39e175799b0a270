-- Retract changelog of count and mean per sensor in arrival order.
WITH r AS (
  SELECT seq, id, temp,
         count(*) OVER w AS n,
         sum(temp) OVER w AS s,
         sum(temp) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS s0
  FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
)
SELECT seq, true AS add, id, n AS cnt, s / n AS avg_temp FROM r
UNION ALL
SELECT seq, false AS add, id, n - 1 AS cnt, s0 / (n - 1) AS avg_temp FROM r WHERE n > 1
