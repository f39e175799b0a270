-- High and low substreams unioned back.
SELECT seq, id, ts, temp FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) AND temp > 30
UNION ALL
SELECT seq, id, ts, temp FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) AND NOT temp > 30
