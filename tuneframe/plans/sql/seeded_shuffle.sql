SELECT record_id, pos FROM shuffled_records
