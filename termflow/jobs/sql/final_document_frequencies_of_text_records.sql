-- Per term, the valid records whose terms include it.
-- U+0130 lowercases to i and U+0307, as full Unicode lowercasing gives.
WITH pairs AS (
  SELECT DISTINCT seq, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '[a-z0-9](?:[^ \t\n\x0B\f\r]*[a-z0-9])?')) AS term
  FROM text_records
  WHERE key IS NOT NULL AND text IS NOT NULL
)
SELECT term, count(*)::BIGINT AS df FROM pairs GROUP BY term
