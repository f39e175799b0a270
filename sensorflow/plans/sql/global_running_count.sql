-- Every reading numbered in arrival order.
SELECT seq, id, row_number() OVER (ORDER BY seq) AS n FROM readings
