SELECT run_id, step, learning_rate AS logged_lr,
       CASE WHEN scheduler NOT IN ('cosine', 'linear') OR w < 0 OR w >= t OR step < 0 OR step > t THEN NULL
            WHEN step < w THEN peak_lr * step / w
            WHEN scheduler = 'cosine' THEN peak_lr * (1 + cos(pi() * (step - w) / (t - w))) / 2
            ELSE peak_lr * (t - step) / (t - w) END AS expected_lr,
       abs(logged_lr - expected_lr) <= 1e-9 AS on_schedule
FROM train_curve
JOIN (SELECT *, max_steps AS t, ceil(max_steps * warmup_ratio)::BIGINT AS w FROM tuning_runs) USING (run_id)
