-- The document count after each valid text record.
SELECT seq, row_number() OVER (ORDER BY seq)::BIGINT AS document_count
FROM text_records
WHERE key IS NOT NULL AND text IS NOT NULL
