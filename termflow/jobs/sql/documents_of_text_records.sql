-- Text records with the text wrapped in a document.
SELECT seq, key, {'text': text} AS document FROM text_records
