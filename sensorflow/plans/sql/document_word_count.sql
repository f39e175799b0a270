-- Space-separated tokens of every line of every document with their counts.
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS value FROM documents WHERE text IS NOT NULL),
t AS (
  SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM l
)
SELECT word, count(*) AS cnt FROM t GROUP BY word
