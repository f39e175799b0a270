-- Last-arrived valid reading per sensor.
SELECT id, max(seq) AS seq, arg_max(ts, seq) AS ts, arg_max(temp, seq) AS temp
FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) GROUP BY id
