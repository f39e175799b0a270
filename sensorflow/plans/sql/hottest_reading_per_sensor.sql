-- Hottest valid reading per sensor; the lowest seq wins a tie.
SELECT id, seq, ts, temp FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY temp DESC, seq) AS rn FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
) WHERE rn = 1
