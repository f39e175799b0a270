-- Count and mean per sensor in the declared columns id, count, temperature.
SELECT id, count(*) AS count, avg(temp) AS temperature FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) GROUP BY id
