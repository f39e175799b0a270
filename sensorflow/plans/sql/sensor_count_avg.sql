-- Number of valid readings and mean temperature per sensor.
SELECT id, count(*) AS cnt, avg(temp) AS avg_temp
FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) GROUP BY id
