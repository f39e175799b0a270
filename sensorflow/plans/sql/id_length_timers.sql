-- Id length per reading, and the distinct one-second timers per sensor.
SELECT 'len' AS kind, seq, id, length(id)::INTEGER AS len, NULL::TIMESTAMP AS fire_time FROM readings
UNION ALL
SELECT DISTINCT 'timer' AS kind, NULL::BIGINT AS seq, id, NULL::INTEGER AS len,
       make_timestamp((epoch_us(arrived) // 1000) * 1000 + 1000000) AS fire_time
FROM readings
