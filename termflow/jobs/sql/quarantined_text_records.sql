-- Text records scoring cannot take, with the reason.
SELECT seq, topic, CASE WHEN key IS NULL THEN 'null key' ELSE 'null text' END AS reason
FROM text_records
WHERE key IS NULL OR text IS NULL
