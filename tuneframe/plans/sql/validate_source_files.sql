SELECT object_key,
       CASE WHEN content IS NULL THEN 'bad_encoding'
            WHEN kind IS NULL THEN 'malformed'
            WHEN kind <> 'ARRAY' THEN 'not_array'
            WHEN len(elements) < 2 THEN 'too_small'
            ELSE 'ok' END AS status,
       len(elements) AS n_records,
       len(list_filter(elements, lambda e: (e ->> 'Question') || (e ->> 'Response') IS NOT NULL)) AS n_complete,
       list_has_all(json_keys(elements[1]), ['Question', 'Response']) AS first_has_keys
FROM parsed_uploads
WHERE is_current
