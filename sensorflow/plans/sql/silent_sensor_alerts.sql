-- Sensors not seen again within a minute, as far as that minute has passed.
WITH s AS (SELECT DISTINCT id, arrived FROM readings),
n AS (SELECT id, arrived, lead(arrived) OVER (PARTITION BY id ORDER BY arrived) AS back_at FROM s)
SELECT id, arrived AS last_seen, arrived + INTERVAL 60 SECOND AS alert_time, back_at FROM n
WHERE (back_at IS NULL OR back_at >= arrived + INTERVAL 60 SECOND)
  AND arrived + INTERVAL 60 SECOND <= (SELECT max(arrived) FROM readings)
