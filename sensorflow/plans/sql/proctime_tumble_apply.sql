-- Readings per sensor and 15-second arrival window, window end in epoch milliseconds.
SELECT id, (b + 1) * 15000 AS window_end, count(*)::INTEGER AS cnt
FROM (SELECT id, floor(epoch_us(arrived) / 15000000)::BIGINT AS b FROM readings) GROUP BY id, b
