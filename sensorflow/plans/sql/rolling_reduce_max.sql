-- For every valid reading, its ts and the sensor's highest temperature so far.
SELECT seq, id, ts, max(temp) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_temp
FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
