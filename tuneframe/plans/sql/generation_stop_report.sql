SELECT run_id, count(*) AS n_outputs, count(*) - count(n_tokens) AS n_unusable,
       count(*) FILTER (ended) AS n_ended,
       count(*) FILTER (n_tokens = 200 AND NOT ended) AS n_at_limit,
       count(*) FILTER (n_tokens = 0 OR n_tokens = 1 AND ended) AS n_empty,
       avg(n_tokens) AS mean_tokens
FROM completions
GROUP BY run_id
