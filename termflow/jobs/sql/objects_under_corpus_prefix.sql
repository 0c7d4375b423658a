-- Every object under s3://corpus-raw/texts/, once.
SELECT 's3://' || bucket || '/' || object_key AS uri, 's3://' || bucket || '/' || object_key AS key,
       bucket, object_key, size_bytes
FROM store_objects
WHERE bucket = 'corpus-raw' AND starts_with(object_key, 'texts/')
