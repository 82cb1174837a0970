WITH metric_values AS (
    SELECT run_id, step, 'loss' AS metric, loss AS value FROM train_curve
    UNION ALL SELECT run_id, step, 'accuracy', accuracy FROM train_curve
    UNION ALL SELECT run_id, step, 'eval_loss', eval_loss FROM eval_curve
    UNION ALL SELECT run_id, step, 'eval_accuracy', eval_accuracy FROM eval_curve
), curves AS (
    SELECT run_id, metric, count(*) AS n, (n + 1) // 2 AS m, list(value ORDER BY step) AS v, list(step ORDER BY step) AS s
    FROM metric_values
    WHERE value IS NOT NULL
    GROUP BY run_id, metric
)
SELECT run_id, metric, n AS n_points, v[1] AS start_value, v[m] AS middle_value, v[n] AS end_value,
       v[n] - v[1] AS change,
       (v[m] - v[1]) / nullif(s[m] - s[1], 0) AS early_slope,
       (v[n] - v[m]) / nullif(s[n] - s[m], 0) AS late_slope,
       v = list_sort(v) OR v = list_reverse_sort(v) AS monotone
FROM curves
