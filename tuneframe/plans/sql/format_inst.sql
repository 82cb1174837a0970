SELECT record_id, text FROM record_pairs
