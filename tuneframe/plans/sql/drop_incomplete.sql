SELECT record_id, corpus, question, answer FROM record_pairs WHERE question IS NOT NULL AND answer IS NOT NULL
