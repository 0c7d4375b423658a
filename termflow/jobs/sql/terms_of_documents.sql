-- Every term occurrence of every text of the documents table: (seq = doc_id, pos, term).
-- U+0130 lowercases to i and U+0307, as full Unicode lowercasing gives.
-- The whitespace class is spelled out so that it holds the vertical tab.
SELECT seq, pos, term
FROM (
  SELECT doc_id::BIGINT AS seq,
         unnest(regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '[a-z0-9](?:[^ \t\n\x0B\f\r]*[a-z0-9])?')) AS term,
         unnest(generate_series(0, len(regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '[a-z0-9](?:[^ \t\n\x0B\f\r]*[a-z0-9])?')) - 1)) AS pos
  FROM documents
  WHERE text IS NOT NULL
)
