SELECT DISTINCT request_id, '<s>[INST] ' || question || ' [/INST]' AS prompt FROM question_requests
