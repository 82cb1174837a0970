SELECT e.run_id, e.step, eval_loss, t.step AS train_step, loss AS train_loss, eval_loss - loss AS gap,
       coalesce(eval_loss > lag(eval_loss) OVER w AND loss < lag(loss) OVER w, false) AS loss_flag,
       coalesce(eval_accuracy <= lag(eval_accuracy) OVER w AND accuracy > lag(accuracy) OVER w, false) AS accuracy_flag
FROM eval_curve e
ASOF LEFT JOIN (SELECT * FROM train_curve WHERE loss IS NOT NULL) t ON e.run_id = t.run_id AND e.step >= t.step
WINDOW w AS (PARTITION BY e.run_id ORDER BY e.step)
