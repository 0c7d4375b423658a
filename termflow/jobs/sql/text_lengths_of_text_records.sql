-- Length in code points of every text, and the reporter's line.
SELECT seq, key, length(text)::BIGINT AS n_chars,
       coalesce(key, 'None') || ' has ' || CAST(length(text) AS VARCHAR) || ' characters' AS line
FROM text_records
WHERE text IS NOT NULL
