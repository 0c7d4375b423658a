-- Occurrences of each distinct term in each valid text record.
-- U+0130 lowercases to i and U+0307, as full Unicode lowercasing gives.
SELECT seq, key, term, count(*)::BIGINT AS term_count
FROM (
  SELECT seq, key, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '[a-z0-9](?:[^ \t\n\x0B\f\r]*[a-z0-9])?')) AS term
  FROM text_records
  WHERE key IS NOT NULL AND text IS NOT NULL
)
GROUP BY seq, key, term
