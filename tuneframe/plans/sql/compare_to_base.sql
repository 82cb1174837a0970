SELECT run_id, t.step, count(*) AS n_pairs,
       sum(b.nll_sum) / sum(b.n_targets) AS base_loss, sum(t.nll_sum) / sum(t.n_targets) AS tuned_loss,
       sum(b.n_correct) / sum(b.n_targets) AS base_accuracy, sum(t.n_correct) / sum(t.n_targets) AS tuned_accuracy,
       count(*) FILTER (t.nll_sum / t.n_targets < b.nll_sum / b.n_targets) AS n_improved
FROM held_out_scores t JOIN held_out_scores b USING (run_id, line_id)
WHERE t.step > 0 AND b.step = 0
GROUP BY run_id, t.step
