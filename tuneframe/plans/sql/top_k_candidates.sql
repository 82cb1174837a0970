SELECT group_id, token, score, score_rank FROM ranked_candidates WHERE score_rank <= 50
