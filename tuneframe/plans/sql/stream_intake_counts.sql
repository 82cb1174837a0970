SELECT corpus, created_at::DATE AS created_on, count(*) AS n_loaded, count(text) AS n_kept,
       count(*) - count(text) AS n_dropped
FROM record_pairs
GROUP BY corpus, created_on
