-- Readings of sensor_6.
SELECT seq, id, temp FROM readings WHERE id = 'sensor_6'
