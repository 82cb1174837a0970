SELECT run_id, (step + 9) // 10 * 10 AS end_step, count(*) AS n_points, avg(loss) AS loss, avg(accuracy) AS accuracy,
       arg_max(learning_rate, step) AS learning_rate
FROM train_curve
GROUP BY run_id, end_step
