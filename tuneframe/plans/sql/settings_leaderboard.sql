SELECT dataset, base_model, lora_r, peak_lr, count(*) AS n_runs, avg(eval_loss) AS mean_loss,
       min(eval_loss) AS best_loss, first(run_id ORDER BY eval_loss, run_id) AS best_run_id,
       rank() OVER (PARTITION BY dataset ORDER BY min(eval_loss)) AS place
FROM (SELECT * FROM eval_curve QUALIFY step = max(step) OVER (PARTITION BY run_id)) JOIN tuning_runs USING (run_id)
WHERE eval_loss IS NOT NULL AND dataset IS NOT NULL
GROUP BY dataset, base_model, lora_r, peak_lr
