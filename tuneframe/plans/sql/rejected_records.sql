SELECT record_id, corpus,
       CASE WHEN answer IS NOT NULL THEN 'missing_question'
            WHEN question IS NOT NULL THEN 'missing_answer'
            ELSE 'missing_both' END AS reason,
       body
FROM record_pairs
WHERE text IS NULL
