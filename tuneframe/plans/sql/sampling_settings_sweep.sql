WITH settings AS (
    SELECT temperature, unnest([0.5, 0.9, 0.95]::DOUBLE[]) AS top_p
    FROM (SELECT unnest([0.3, 0.7, 1.0]::DOUBLE[]) AS temperature)
), kept AS (
    SELECT temperature, top_p, group_id, exp(below_best / temperature) AS weight
    FROM ranked_candidates JOIN settings ON score_rank <= 50
    WINDOW whole AS (PARTITION BY temperature, top_p, group_id)
    QUALIFY (sum(weight) OVER (whole ORDER BY score DESC, token) - weight) / sum(weight) OVER whole < top_p - 1e-9
), choices AS (
    SELECT temperature, top_p, count(*) AS n_kept, max(weight) / sum(weight) AS top_probability,
           ln(sum(weight)) - sum(weight * ln(weight)) / sum(weight) AS entropy
    FROM kept
    GROUP BY temperature, top_p, group_id
)
SELECT temperature, top_p, count(n_kept) AS n_groups, avg(n_kept) AS mean_kept,
       avg(top_probability) AS mean_top_probability, avg(entropy) AS mean_entropy
FROM settings LEFT JOIN choices USING (temperature, top_p)
GROUP BY temperature, top_p
