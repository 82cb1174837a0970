SELECT run_id, last_step, last_step * batch_size * grad_accum AS samples,
       last_step / seconds AS steps_per_s, samples / seconds AS samples_per_s
FROM (SELECT *, CASE WHEN isfinite(runtime_s) AND runtime_s > 0 THEN runtime_s END AS seconds FROM tuning_runs)
LEFT JOIN (SELECT run_id, max(step) AS last_step FROM train_points GROUP BY run_id) USING (run_id)
