SELECT upload_id, ordinal, object_key, question, answer FROM upload_pairs
