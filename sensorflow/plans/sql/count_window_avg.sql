-- On every second valid reading of a sensor, the mean of its last ten.
SELECT seq, id, avg_temp FROM (
  SELECT seq, id,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS k,
         avg(temp) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temp
  FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
) WHERE k % 2 = 0
