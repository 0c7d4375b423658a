-- After each valid record with terms, the best score row of its key so far.
-- U+0130 lowercases to i and U+0307, as full Unicode lowercasing gives.
WITH valid AS (
  SELECT seq, key, text FROM text_records WHERE key IS NOT NULL AND text IS NOT NULL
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
), per_record AS (
  SELECT seq, key, max({'s': tf_idf, 't': term}) AS b FROM scores GROUP BY seq, key
)
SELECT seq, key, best.t AS term, best.s AS tf_idf
FROM (SELECT seq, key, max(b) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best FROM per_record)
