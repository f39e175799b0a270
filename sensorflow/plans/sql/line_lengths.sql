-- Length of each raw line in code points.
SELECT line_id, length(value)::INTEGER AS len FROM reading_lines
