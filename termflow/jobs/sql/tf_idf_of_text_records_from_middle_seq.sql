-- TF-IDF as of arrival of the valid text records from the lower median seq on.
-- U+0130 lowercases to i and U+0307, as full Unicode lowercasing gives.
WITH cut AS (
  SELECT seq FROM (SELECT seq, row_number() OVER (ORDER BY seq) AS r, count(*) OVER () AS n FROM text_records)
  WHERE r = (n + 1) // 2
), valid AS (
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
)
SELECT seq, key, term, tf_idf FROM scores WHERE seq >= (SELECT seq FROM cut)
