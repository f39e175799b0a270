-- Longest stretch of valid readings without a fall, per sensor; the earliest on ties.
WITH r AS (
  SELECT seq, id, temp, coalesce(temp < lag(temp) OVER w, true) AS starts
  FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) WINDOW w AS (PARTITION BY id ORDER BY seq)
), s AS (
  SELECT *, sum(starts::int) OVER (PARTITION BY id ORDER BY seq) AS stretch FROM r
), g AS (
  SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS cnt, arg_min(temp, seq) AS first_temp, arg_max(temp, seq) AS last_temp
  FROM s GROUP BY id, stretch
)
SELECT id, first_seq, last_seq, cnt, first_temp, last_temp FROM g
QUALIFY row_number() OVER (PARTITION BY id ORDER BY cnt DESC, first_seq) = 1
