-- Document records with the document replaced by its text.
SELECT seq, key, document.text AS text FROM document_records WHERE document IS NOT NULL
