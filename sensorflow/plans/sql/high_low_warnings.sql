-- High readings keep their temperature, low ones carry only the id.
SELECT seq, id, temp, 'high temp waring' AS msg FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) AND temp > 30
UNION ALL
SELECT seq, id, NULL::DOUBLE AS temp, 'low temp waring' AS msg FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) AND NOT temp > 30
