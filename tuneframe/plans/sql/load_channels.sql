SELECT line_id, dataset, channel AS split,
       CASE WHEN object IS NULL THEN 'malformed' WHEN text IS NULL THEN 'no_text' ELSE 'ok' END AS status,
       text, bool_and(object IS NOT NULL) OVER (PARTITION BY dataset, channel) AS loadable
FROM parsed_lines
WHERE NOT is_blank
