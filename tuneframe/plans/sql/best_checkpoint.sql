SELECT run_id, count(*) AS n_checkpoints, first(step ORDER BY eval_loss, step) AS best_step, min(eval_loss) AS best_loss,
       max(step) AS last_step, arg_max(eval_loss, step) AS last_loss
FROM eval_curve JOIN (SELECT * FROM tuning_runs WHERE save_steps > 0) USING (run_id)
WHERE eval_loss IS NOT NULL AND step % nullif(save_steps, 0) = 0
GROUP BY run_id
