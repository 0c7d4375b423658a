-- The valid text record with the greatest seq, per key.
SELECT key, seq, text
FROM (SELECT key, seq, text, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS r
      FROM text_records WHERE key IS NOT NULL AND text IS NOT NULL)
WHERE r = 1
