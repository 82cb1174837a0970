WITH typed AS (
    SELECT dataset, channel, m.key AS feature,
           CASE m.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'float' WHEN 'NULL' THEN NULL
                       WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' ELSE lower(m.type) END AS kind
    FROM parsed_lines, json_each(object) m
)
SELECT dataset, channel, feature,
       CASE WHEN count(kind) = 0 THEN 'null'
            WHEN min(kind) = max(kind) THEN min(kind)
            WHEN bool_and(kind IN ('integer', 'float')) THEN 'float'
            ELSE 'mixed' END AS json_type,
       count(*) AS n_lines, count(*) - count(kind) AS n_null
FROM typed
GROUP BY dataset, channel, feature
