SELECT run_id, step, count(*) AS n_examples, sum(n_targets)::BIGINT AS n_targets,
       sum(nll_sum) / sum(n_targets) AS loss, sum(n_correct) / sum(n_targets) AS mean_token_accuracy,
       max(scored_at) AS last_scored_at
FROM counted_scores
GROUP BY run_id, step
