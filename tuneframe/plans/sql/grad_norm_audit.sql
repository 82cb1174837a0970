SELECT run_id, count(norm) AS n_finite, count(grad_norm) - count(norm) AS n_broken,
       min(norm) AS min_norm, avg(norm) AS mean_norm, max(norm) AS max_norm,
       avg((norm > max_grad_norm)::INT) AS clipped_share
FROM (SELECT *, CASE WHEN isfinite(grad_norm) THEN grad_norm END AS norm FROM train_entries)
JOIN tuning_runs USING (run_id)
GROUP BY run_id
