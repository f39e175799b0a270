-- Raw lines that start with sensor_1.
SELECT line_id, value FROM reading_lines WHERE starts_with(value, 'sensor_1')
