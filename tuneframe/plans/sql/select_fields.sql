SELECT record_id, object ->> 'instruction' AS question, object ->> 'output' AS answer FROM record_objects
