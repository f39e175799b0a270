-- Readings by how many seconds they trail the largest event time before them.
WITH r AS (
  SELECT ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lead
  FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
), l AS (
  SELECT CAST(least(greatest(coalesce(lead::HUGEINT - ts::HUGEINT, 0), 0), 9223372036854775807) AS BIGINT) AS lag, count(*) AS cnt
  FROM r GROUP BY ALL
)
SELECT lag, cnt, (sum(cnt) OVER (ORDER BY lag))::DOUBLE / (sum(cnt) OVER ())::DOUBLE AS share_within FROM l
