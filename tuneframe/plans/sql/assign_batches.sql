SELECT epoch, row_number() OVER w - 1 AS pos, line_id, pos // 4 AS batch,
       epoch * ((count(*) OVER (PARTITION BY epoch) + 15) // 16) + batch // 4 + 1 AS step
FROM (SELECT line_id, unnest(range(3)) AS epoch FROM train_examples)
WINDOW w AS (PARTITION BY epoch ORDER BY left(md5((42 + epoch) || ':' || line_id), 15), line_id)
