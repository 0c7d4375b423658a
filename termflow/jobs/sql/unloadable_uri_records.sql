-- URI records the loader cannot load, with the first reason that applies.
SELECT u.seq,
       CASE WHEN u.uri IS NULL THEN 'null uri'
            WHEN NOT regexp_matches(u.uri, '^s3://[^/]+/.+$', 's') THEN 'malformed uri'
            ELSE 'missing object' END AS reason
FROM uri_records u
LEFT JOIN store_objects o
  ON regexp_matches(u.uri, '^s3://[^/]+/.+$', 's')
 AND o.bucket = regexp_extract(u.uri, '^s3://([^/]+)/(.+)$', 1, 's')
 AND o.object_key = regexp_extract(u.uri, '^s3://([^/]+)/(.+)$', 2, 's')
WHERE o.object_id IS NULL
