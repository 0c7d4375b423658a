-- All valid text records, repeats and texts without terms included.
SELECT count(*)::BIGINT AS document_count FROM text_records WHERE key IS NOT NULL AND text IS NOT NULL
