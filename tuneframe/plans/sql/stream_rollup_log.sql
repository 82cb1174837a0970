SELECT run_id, (step + 99) // 100 * 100 AS end_step, count(*) AS n_points, avg(loss) AS loss, avg(accuracy) AS accuracy,
       max(grad_norm) AS max_norm
FROM train_curve
GROUP BY run_id, end_step
