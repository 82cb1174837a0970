WITH logged AS (
    SELECT run_id, 'train' AS log_name, step FROM train_points UNION SELECT run_id, 'eval', step FROM eval_points
), intervals AS (
    SELECT run_id, unnest(['train', 'eval']) AS log_name, unnest([logging_steps, eval_steps]) AS every FROM tuning_runs
), expected AS (
    SELECT run_id, log_name, every, unnest(generate_series(every, last_step, every)) AS step
    FROM intervals JOIN (SELECT run_id, max(step) AS last_step FROM logged GROUP BY run_id) USING (run_id)
    WHERE every > 0
), missing AS (
    SELECT *, step // every - row_number() OVER (PARTITION BY run_id, log_name ORDER BY step) AS stretch
    FROM expected ANTI JOIN logged USING (run_id, log_name, step)
)
SELECT run_id, log_name, min(step) AS from_step, max(step) AS to_step, count(*) AS n_missing
FROM missing
GROUP BY run_id, log_name, stretch
