SELECT conv_id, turn, CASE WHEN (row_number() OVER w - 1) * 10 < count(*) OVER () THEN 'eval' ELSE 'train' END AS split,
       '### Human: ' || question || chr(10) || '### Assistant: ' || answer AS text
FROM turn_pairs
WINDOW w AS (ORDER BY left(md5('42:' || conv_id || ':' || turn), 15), conv_id, turn)
