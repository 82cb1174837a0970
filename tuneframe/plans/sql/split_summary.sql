WITH sides AS (
    SELECT corpus, text, (row_number() OVER w - 1) * 10 < count(*) OVER (PARTITION BY corpus) AS held_out
    FROM record_pairs
    WINDOW w AS (PARTITION BY corpus ORDER BY left(md5('42:' || record_id), 15), record_id)
)
SELECT corpus, count(*) AS n_loaded, count(text) AS n_kept, count(*) - count(text) AS n_dropped,
       count(*) FILTER (NOT held_out) AS train_loaded, count(*) FILTER (held_out) AS eval_loaded,
       count(text) FILTER (NOT held_out) AS train_kept, count(text) FILTER (held_out) AS eval_kept
FROM sides
GROUP BY ROLLUP (corpus)
