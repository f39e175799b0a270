-- Space-separated tokens of all word lines with their counts.
WITH t AS (
  SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM word_lines
)
SELECT word, count(*) AS cnt FROM t GROUP BY word
