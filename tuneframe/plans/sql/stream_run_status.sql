SELECT run_id, step, logged_at, CASE WHEN isfinite(p.loss) THEN p.loss END AS loss,
       CASE WHEN max_steps > 0 THEN step / max_steps END AS progress,
       count(*) FILTER (NOT isfinite(p.loss) OR NOT isfinite(grad_norm)) OVER (PARTITION BY run_id) > 0 AS diverged
FROM train_points p LEFT JOIN tuning_runs USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY entry_id DESC) = 1
