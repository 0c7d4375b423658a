-- The ten terms of greatest mean TF-IDF over the valid records of each topic.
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
), sizes AS (
  SELECT topic, count(*) AS n FROM text_records WHERE key IS NOT NULL AND text IS NOT NULL GROUP BY topic
), means AS (
  SELECT topic, term, round(sum(tf_idf) / any_value(sizes.n), 9) AS importance, count(*) AS n_records
  FROM scores JOIN text_records USING (seq) JOIN sizes USING (topic) GROUP BY topic, term
)
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY importance DESC, term DESC))::INTEGER AS place, term, importance, n_records
FROM means QUALIFY place <= 10
