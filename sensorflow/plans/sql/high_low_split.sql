-- Valid readings tagged high above 30, else low.
SELECT seq, id, ts, temp, CASE WHEN temp > 30 THEN 'high' ELSE 'low' END AS tag FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
