-- Offloaded records whose value cannot be restored, with the first reason that applies.
WITH objects AS (
  SELECT 's3://' || bucket || '/' || object_key AS uri, content FROM store_objects
), judged AS (
  SELECT r.seq,
         CASE WHEN r.value IS NULL THEN 'null value'
              WHEN r.value.inline IS NULL AND r.value.uri IS NULL THEN 'no payload'
              WHEN r.value.inline IS NOT NULL AND r.value.uri IS NOT NULL THEN 'two payloads'
              WHEN r.value.uri IS NOT NULL AND o.uri IS NULL THEN 'missing object'
              WHEN r.value.size IS NULL
                   OR r.value.size <> octet_length(coalesce(r.value.inline, o.content)) THEN 'size mismatch'
         END AS reason
  FROM offloaded_records r
  LEFT JOIN objects o
    ON r.value.inline IS NULL AND r.value.uri IS NOT NULL AND o.uri = r.value.uri
)
SELECT seq, reason FROM judged WHERE reason IS NOT NULL
