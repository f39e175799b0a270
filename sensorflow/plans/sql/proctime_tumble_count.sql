-- Readings per sensor and 15-second window of arrival time.
SELECT id, make_timestamp(b * 15000000) AS window_start, make_timestamp((b + 1) * 15000000) AS window_end, count(*) AS cnt
FROM (SELECT id, floor(epoch_us(arrived) / 15000000)::BIGINT AS b FROM readings) GROUP BY id, b
