SELECT output_id, completion_ids, n_tokens, ended FROM completions
