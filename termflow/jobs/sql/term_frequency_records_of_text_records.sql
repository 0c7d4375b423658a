-- The first scoring stage's output: term frequencies stamped with the running document count.
-- U+0130 lowercases to i and U+0307, as full Unicode lowercasing gives.
WITH ranked AS (
  SELECT seq, key, text, row_number() OVER (ORDER BY seq) AS n
  FROM text_records
  WHERE key IS NOT NULL AND text IS NOT NULL
), counts AS (
  SELECT seq, key, n, term, count(*) AS c
  FROM (SELECT seq, key, n, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '[a-z0-9](?:[^ \t\n\x0B\f\r]*[a-z0-9])?')) AS term FROM ranked)
  GROUP BY seq, key, n, term
)
SELECT seq, term AS key, key AS document, c::DOUBLE / max(c) OVER (PARTITION BY seq) AS tf, n::BIGINT AS document_count
FROM counts
