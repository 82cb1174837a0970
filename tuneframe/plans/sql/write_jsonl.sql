SELECT row_number() OVER (ORDER BY record_id) - 1 AS line_no, text FROM record_pairs WHERE text IS NOT NULL
