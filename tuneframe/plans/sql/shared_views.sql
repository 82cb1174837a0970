-- Views that the statements in this folder build on. A blank line separates them.

-- DuckDB accepts NaN and trailing commas in JSON, so these are looked for outside the strings.
record_objects AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' AND NOT regexp_matches(
                  regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
              ) THEN body END AS object
    FROM qa_records
)

record_pairs AS (
    SELECT *, object ->> 'Question' AS question, object ->> 'Response' AS answer,
           '<s>[INST] ' || question || ' [/INST] ' || answer || ' </s>' AS text
    FROM record_objects
)

shuffled_records AS (
    SELECT *, row_number() OVER (ORDER BY left(md5('42:' || record_id), 15), record_id) - 1 AS pos,
           CASE WHEN pos * 10 < count(*) OVER () THEN 'eval' ELSE 'train' END AS split
    FROM record_pairs
)

decoded_uploads AS (
    SELECT *, try(decode(file_bytes)) AS content,
           upload_id = max(upload_id) OVER (PARTITION BY object_key) AS is_current
    FROM source_files
    WHERE ends_with(object_key, '.json')
)

parsed_uploads AS (
    SELECT *, CASE WHEN NOT regexp_matches(
                  regexp_replace(content, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
              ) THEN try(json_type(content)) END AS kind,
           json_extract(CASE WHEN kind = 'ARRAY' THEN content END, '$[*]') AS elements
    FROM decoded_uploads
)

upload_pairs AS (
    SELECT *, element ->> 'Question' AS question, element ->> 'Response' AS answer,
           '<s>[INST] ' || question || ' [/INST] ' || answer || ' </s>' AS text
    FROM (SELECT upload_id, object_key, is_current, len(elements) AS n_records,
                 unnest(range(len(elements))) AS ordinal, unnest(elements) AS element
          FROM parsed_uploads)
)

turn_pairs AS (
    SELECT conv_id, turn, text AS question, CASE WHEN lead(role) OVER w = 'assistant' THEN lead(text) OVER w END AS answer
    FROM (SELECT * FROM conversations WHERE turn IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY conv_id, turn ORDER BY role NULLS LAST, text NULLS LAST) = 1)
    WINDOW w AS (PARTITION BY conv_id ORDER BY turn)
    QUALIFY role = 'user'
)

parsed_lines AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' AND NOT regexp_matches(
                  regexp_replace(line, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
              ) THEN line END AS object,
           CASE WHEN json_type(object, 'text') = 'VARCHAR' THEN object ->> 'text' END AS text,
           regexp_full_match(line, '[ \t\r\n]*') AS is_blank
    FROM channel_lines
)

train_examples AS (
    SELECT line_id, dataset FROM parsed_lines WHERE channel = 'train' AND text IS NOT NULL
)

sized_runs AS (
    SELECT *, batch_size::BIGINT * grad_accum AS effective_batch,
           (SELECT count(*) FROM train_examples e WHERE e.dataset = r.dataset) AS n_train
    FROM tuning_runs r
)

train_entries AS (
    SELECT * FROM train_points QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY entry_id DESC) = 1
)

eval_entries AS (
    SELECT * FROM eval_points QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY entry_id DESC) = 1
)

train_curve AS (
    SELECT run_id, step,
           CASE WHEN isfinite(loss) THEN loss END AS loss,
           CASE WHEN isfinite(accuracy) THEN accuracy END AS accuracy,
           CASE WHEN isfinite(learning_rate) THEN learning_rate END AS learning_rate,
           CASE WHEN isfinite(grad_norm) THEN grad_norm END AS grad_norm
    FROM train_entries
)

eval_curve AS (
    SELECT run_id, step,
           CASE WHEN isfinite(eval_loss) THEN eval_loss END AS eval_loss,
           CASE WHEN isfinite(eval_accuracy) THEN eval_accuracy END AS eval_accuracy
    FROM eval_entries
)

counted_scores AS (
    SELECT DISTINCT * FROM example_scores WHERE n_targets > 0 AND isfinite(nll_sum) AND n_correct IS NOT NULL
)

held_out_scores AS (
    SELECT * FROM counted_scores JOIN channel_lines USING (line_id) WHERE channel = 'eval'
)

completions AS (
    SELECT output_id, run_id, new_ids[:coalesce(list_position(new_ids, 50256), 200)] AS completion_ids,
           len(completion_ids) AS n_tokens, list_contains(completion_ids, 50256) AS ended
    FROM (SELECT *, CASE WHEN prompt_width >= 0 THEN output_ids[prompt_width::BIGINT + 1:][:200] END AS new_ids
          FROM model_outputs)
)

ranked_candidates AS (
    SELECT *, rank() OVER (PARTITION BY group_id ORDER BY score DESC) AS score_rank,
           score - max(score) OVER (PARTITION BY group_id) AS below_best
    FROM (SELECT DISTINCT * FROM token_scores WHERE isfinite(score))
)
