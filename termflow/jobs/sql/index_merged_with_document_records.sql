-- The search index after upserting valid document records; the greatest seq wins, an equal seq keeps the entry.
WITH candidates AS (
  SELECT doc_key, document, seq, 1 AS held FROM search_index
  UNION ALL
  SELECT key, document, seq, 0 FROM document_records
  WHERE key IS NOT NULL AND document IS NOT NULL AND document.text IS NOT NULL
)
SELECT doc_key, document, seq
FROM (SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY seq DESC, held DESC) AS r FROM candidates)
WHERE r = 1
