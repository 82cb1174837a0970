WITH kept AS (
    SELECT group_id, token, score, exp(below_best / 0.7) AS weight
    FROM ranked_candidates
    WHERE score_rank <= 50
    QUALIFY (sum(weight) OVER (PARTITION BY group_id ORDER BY score DESC, token) - weight)
            / sum(weight) OVER (PARTITION BY group_id) < 0.9 - 1e-9
), stretches AS (
    SELECT group_id, count(*) OVER whole AS n_kept, token, weight / sum(weight) OVER whole AS probability,
           sum(weight) OVER (whole ORDER BY score DESC, token) / sum(weight) OVER whole AS reach
    FROM kept
    WINDOW whole AS (PARTITION BY group_id)
)
SELECT group_id, n_kept, token, probability
FROM stretches
WHERE reach > ('0x' || left(md5('42:' || group_id), 13))::BIGINT / 2 ** 52
QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY reach) = 1
