WITH found AS (
    SELECT corpus, m.key AS key_name, m.type AS kind FROM record_objects, json_each(object) m
    UNION ALL
    SELECT DISTINCT corpus, unnest(['Question', 'Response']), NULL FROM qa_records
)
SELECT corpus, key_name, key_name IN ('Question', 'Response') AS required,
       count(*) FILTER (kind <> 'NULL') AS n_filled,
       count(*) FILTER (kind = 'NULL') AS n_null,
       n_records - count(kind) AS n_absent
FROM found JOIN (SELECT corpus, count(*) AS n_records FROM qa_records GROUP BY corpus) USING (corpus)
GROUP BY corpus, key_name, n_records
