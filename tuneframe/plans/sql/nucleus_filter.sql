WITH kept AS (
    SELECT group_id, token, exp(below_best / 0.7) AS weight
    FROM ranked_candidates
    QUALIFY (sum(weight) OVER (PARTITION BY group_id ORDER BY score DESC, token) - weight)
            / sum(weight) OVER (PARTITION BY group_id) < 0.9 - 1e-9
)
SELECT group_id, token, weight / sum(weight) OVER (PARTITION BY group_id) AS probability FROM kept
