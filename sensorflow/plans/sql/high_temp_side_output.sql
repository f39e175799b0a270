-- Valid readings routed to main above 30, else side.
SELECT seq, id, ts, temp, CASE WHEN temp > 30 THEN 'main' ELSE 'side' END AS route FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
