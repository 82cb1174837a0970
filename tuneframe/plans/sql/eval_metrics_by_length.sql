SELECT run_id, (n_targets // 128 * 128)::BIGINT AS length_from, step, count(*) AS n_examples,
       sum(nll_sum) / sum(n_targets) AS loss, sum(n_correct) / sum(n_targets) AS mean_token_accuracy,
       sum(n_targets) / sum(sum(n_targets)) OVER (PARTITION BY run_id) AS target_share
FROM (SELECT * FROM held_out_scores QUALIFY step = max(step) OVER (PARTITION BY run_id))
GROUP BY run_id, length_from, step
