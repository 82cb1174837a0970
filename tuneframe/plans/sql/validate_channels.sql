SELECT dataset,
       count(text) FILTER (channel = 'train') AS n_train,
       count(text) FILTER (channel = 'eval') AS n_eval,
       count(*) FILTER (text IS NULL AND NOT is_blank) AS n_bad,
       n_bad = 0 AND n_train > 0 AND n_eval > 0 AS ready,
       count(*) FILTER (text LIKE '<s>[INST] % [/INST] % </s>') AS n_inst,
       count(*) FILTER (text LIKE '### Human: %' || chr(10) || '### Assistant: %') AS n_dialogue,
       count(text) - n_inst - n_dialogue AS n_other
FROM parsed_lines
GROUP BY dataset
