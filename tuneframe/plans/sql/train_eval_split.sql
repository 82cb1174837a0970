SELECT record_id, corpus, split FROM shuffled_records
