SELECT record_id, '### Human: ' || question || chr(10) || '### Assistant: ' || answer AS text FROM record_pairs
