-- Per key, the score row with the greatest tf_idf over all its records; ties go to the greatest term.
-- U+0130 lowercases to i and U+0307, as full Unicode lowercasing gives.
WITH valid AS (
  SELECT doc_id::BIGINT AS seq, CAST(doc_id AS VARCHAR) AS key, text FROM documents WHERE text IS NOT NULL
), ranked AS (
  SELECT seq, key, text, row_number() OVER (ORDER BY seq) AS n FROM valid
), counts AS (
  SELECT seq, key, n, term, count(*) AS c
  FROM (SELECT seq, key, n, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '[a-z0-9](?:[^ \t\n\x0B\f\r]*[a-z0-9])?')) AS term FROM ranked)
  GROUP BY seq, key, n, term
), scores AS (
  SELECT seq, key, term,
         (c::DOUBLE / max(c) OVER (PARTITION BY seq))
         * ln(n::DOUBLE / (row_number() OVER (PARTITION BY term ORDER BY seq))::DOUBLE) AS tf_idf
  FROM counts
)
SELECT key, term, tf_idf
FROM (SELECT key, term, tf_idf, row_number() OVER (PARTITION BY key ORDER BY tf_idf DESC, term DESC) AS r FROM scores)
WHERE r = 1
