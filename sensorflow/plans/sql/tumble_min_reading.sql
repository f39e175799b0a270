-- Coldest valid reading per sensor and 5-second window; lowest seq on a tie.
SELECT id, window_end, m.o AS seq, m.ts AS ts, m.t AS temp FROM (
  SELECT id, ts - (ts % 5 + 5) % 5 + 5 AS window_end, min({'t': temp, 'o': seq, 'ts': ts}) AS m
  FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) GROUP BY ALL
)
