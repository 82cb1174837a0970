WITH training AS (
    SELECT run_id, max(step) AS last_step, arg_min(loss, step) AS first_loss, arg_max(loss, step) AS final_loss,
           arg_max(accuracy, step) AS final_accuracy, avg((grad_norm > max_grad_norm)::INT) AS clipped_share
    FROM train_curve JOIN tuning_runs USING (run_id)
    GROUP BY run_id
), evaluation AS (
    SELECT run_id, arg_max(eval_loss, step) AS final_eval_loss, bool_and(fell) AS eval_falling
    FROM (SELECT *, eval_loss < lag(eval_loss) OVER (PARTITION BY run_id ORDER BY step) AS fell
          FROM eval_curve WHERE eval_loss IS NOT NULL)
    GROUP BY run_id
)
SELECT run_id, last_step, first_loss, final_loss, final_accuracy, final_eval_loss, eval_falling, clipped_share,
       last_step * effective_batch / CASE WHEN runtime_s > 0 AND NOT isnan(runtime_s) THEN runtime_s END
           AS samples_per_s,
       last_step * effective_batch / nullif(n_train, 0) AS epochs_done
FROM sized_runs LEFT JOIN training USING (run_id) LEFT JOIN evaluation USING (run_id)
