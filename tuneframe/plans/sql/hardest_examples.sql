WITH losses AS (
    SELECT dataset, line_id, line, count(*) AS n_runs, sum(nll_sum) / sum(n_targets) AS loss
    FROM (SELECT * FROM held_out_scores WHERE step > 0 QUALIFY step = max(step) OVER (PARTITION BY run_id))
    GROUP BY dataset, line_id, line
)
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY round(loss, 9) DESC, line_id) AS place,
       line_id, n_runs, loss, line
FROM losses
QUALIFY place <= 20
