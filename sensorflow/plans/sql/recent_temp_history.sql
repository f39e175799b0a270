-- For every valid reading, the previous three temperatures of its sensor, oldest first.
SELECT seq, id, temp,
       coalesce(list(temp) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), []) AS history
FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
