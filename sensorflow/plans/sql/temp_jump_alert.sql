-- Consecutive valid readings of a sensor that differ by at least 10 degrees.
SELECT seq, id, prev_temp, temp FROM (
  SELECT seq, id, temp, lag(temp) OVER (PARTITION BY id ORDER BY seq) AS prev_temp FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
) WHERE abs(temp - prev_temp) >= 10
