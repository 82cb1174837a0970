SELECT record_id, corpus, text FROM record_pairs WHERE text IS NOT NULL
