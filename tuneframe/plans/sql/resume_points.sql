WITH stopped AS (
    SELECT *, (nullif(n_train, 0) + effective_batch - 1) // effective_batch AS steps_per_epoch
    FROM sized_runs JOIN (SELECT run_id, max(step) AS last_step FROM train_points GROUP BY run_id) USING (run_id)
    WHERE least(max_steps, logging_steps, batch_size, grad_accum) > 0 AND last_step + logging_steps <= max_steps
)
SELECT run_id, last_step, CASE WHEN save_steps > 0 THEN last_step // save_steps * save_steps ELSE 0 END AS checkpoint_step,
       max_steps - checkpoint_step AS steps_left, checkpoint_step // steps_per_epoch AS next_epoch,
       checkpoint_step % steps_per_epoch * effective_batch AS next_pos
FROM stopped
