SELECT run_id, step, loss, accuracy, learning_rate, grad_norm, eval_loss, eval_accuracy
FROM train_entries FULL JOIN eval_entries USING (run_id, step)
