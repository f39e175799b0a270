-- For every reading, the number of readings of its sensor up to it.
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM readings
