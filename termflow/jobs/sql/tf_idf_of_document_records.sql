-- TF-IDF of every valid record as of its arrival: tf * ln(N / df), N and df counted up to the record.
-- U+0130 lowercases to i and U+0307, as full Unicode lowercasing gives.
WITH valid AS (
  SELECT seq, key, document.text AS text FROM document_records WHERE key IS NOT NULL AND document IS NOT NULL AND document.text IS NOT NULL
), ranked AS (
  SELECT seq, key, text, row_number() OVER (ORDER BY seq) AS n FROM valid
), counts AS (
  SELECT seq, key, n, term, count(*) AS c
  FROM (SELECT seq, key, n, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '[a-z0-9](?:[^ \t\n\x0B\f\r]*[a-z0-9])?')) AS term FROM ranked)
  GROUP BY seq, key, n, term
)
SELECT seq, key, term,
       (c::DOUBLE / max(c) OVER (PARTITION BY seq))
       * ln(n::DOUBLE / (row_number() OVER (PARTITION BY term ORDER BY seq))::DOUBLE) AS tf_idf
FROM counts
