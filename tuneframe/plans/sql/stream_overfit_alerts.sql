SELECT run_id, step, lag(step) OVER w AS previous_step, eval_loss - lag(eval_loss) OVER w AS eval_change,
       loss - lag(loss) OVER w AS train_change
FROM train_curve JOIN eval_curve USING (run_id, step)
WHERE loss IS NOT NULL AND eval_loss IS NOT NULL
WINDOW w AS (PARTITION BY run_id ORDER BY step)
QUALIFY eval_change > 0 AND train_change < 0
