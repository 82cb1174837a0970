WITH numbered AS (
    SELECT run_id, step, row_number() OVER w AS i, min(eval_loss) OVER w AS best_loss,
           coalesce(eval_loss < min(eval_loss) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improves
    FROM eval_curve
    WHERE eval_loss IS NOT NULL
    WINDOW w AS (PARTITION BY run_id ORDER BY step)
), waiting AS (
    SELECT *, i - max(i) FILTER (improves) OVER (PARTITION BY run_id ORDER BY step) AS waited FROM numbered
)
SELECT run_id, patience, min(step) FILTER (waited = patience) AS stop_step,
       coalesce(max(step) - stop_step, 0) AS steps_saved,
       coalesce(arg_min(best_loss, step) FILTER (waited = patience), min(best_loss)) AS best_loss
FROM (SELECT *, unnest([1, 2, 3]) AS patience FROM waiting)
GROUP BY run_id, patience
