-- sensor_temp after upserting each sensor's latest valid temperature.
WITH latest AS (SELECT id, arg_max(temp, seq) AS temp FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) GROUP BY id)
SELECT coalesce(l.id, s.id) AS id, CASE WHEN l.id IS NOT NULL THEN l.temp ELSE s.temp END AS temp
FROM sensor_temp s FULL OUTER JOIN latest l ON s.id = l.id
