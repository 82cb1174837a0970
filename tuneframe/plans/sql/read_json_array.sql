SELECT object_key, ordinal, question, answer FROM upload_pairs WHERE is_current
