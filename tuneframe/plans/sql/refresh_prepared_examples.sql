SELECT object_key, ordinal, upload_id, text
FROM upload_pairs
WHERE text IS NOT NULL
  AND upload_id IN (SELECT max(upload_id) FROM parsed_uploads WHERE kind = 'ARRAY' GROUP BY object_key)
