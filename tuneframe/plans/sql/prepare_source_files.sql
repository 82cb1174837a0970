SELECT object_key, ordinal, CASE WHEN (row_number() OVER w - 1) * 10 < n_records THEN 'eval' ELSE 'train' END AS split,
       text
FROM upload_pairs
WHERE is_current AND n_records >= 2
WINDOW w AS (PARTITION BY object_key ORDER BY left(md5('42:' || object_key || ':' || ordinal), 15), ordinal)
