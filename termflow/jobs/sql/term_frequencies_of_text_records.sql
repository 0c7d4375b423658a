-- Each distinct term's count over the record's largest term count.
-- U+0130 lowercases to i and U+0307, as full Unicode lowercasing gives.
WITH counts AS (
  SELECT seq, key, term, count(*) AS c
  FROM (
    SELECT seq, key, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '[a-z0-9](?:[^ \t\n\x0B\f\r]*[a-z0-9])?')) AS term
    FROM text_records
    WHERE key IS NOT NULL AND text IS NOT NULL
  )
  GROUP BY seq, key, term
)
SELECT seq, key, term, c::DOUBLE / max(c) OVER (PARTITION BY seq) AS tf FROM counts
