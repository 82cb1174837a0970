SELECT run_id, step, coalesce(channel, 'unknown') AS channel, count(*) AS n_examples,
       sum(n_targets)::BIGINT AS n_targets, sum(nll_sum) / sum(n_targets) AS loss,
       sum(n_correct) / sum(n_targets) AS mean_token_accuracy
FROM counted_scores LEFT JOIN channel_lines USING (line_id)
GROUP BY ALL
