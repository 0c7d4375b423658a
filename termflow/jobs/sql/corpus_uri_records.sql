-- One URI record per corpus object matching \.txt.
SELECT 's3://' || bucket || '/' || object_key AS key, 's3://' || bucket || '/' || object_key AS uri
FROM store_objects
WHERE bucket = 'corpus-raw' AND starts_with(object_key, 'texts/') AND regexp_matches(object_key, '\.txt')
