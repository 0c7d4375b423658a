-- Offloaded text values restored from their inline bytes or the object their pointer names.
WITH objects AS (
  SELECT 's3://' || bucket || '/' || object_key AS uri, content FROM store_objects
)
SELECT r.seq, r.key, decode(coalesce(r.value.inline, o.content)) AS text
FROM offloaded_records r
LEFT JOIN objects o ON r.value.inline IS NULL AND o.uri = r.value.uri
WHERE r.topic = 'texts' AND r.value IS NOT NULL
  AND (r.value.inline IS NOT NULL OR o.uri IS NOT NULL)
