-- Every stored object whose key contains a match of \.txt.
SELECT 's3://' || bucket || '/' || object_key AS uri, object_key
FROM store_objects
WHERE regexp_matches(object_key, '\.txt')
