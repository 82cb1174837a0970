SELECT object_key AS path, octet_length(file_bytes) AS length, file_bytes AS content
FROM decoded_uploads
WHERE is_current
