SELECT record_id, pos, split, text FROM shuffled_records
