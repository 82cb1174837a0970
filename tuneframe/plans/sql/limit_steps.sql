WITH sized AS (
    SELECT *, (count(*) OVER (PARTITION BY dataset) + 7) // 8 AS steps_per_epoch FROM train_examples
)
SELECT dataset, epoch, row_number() OVER w - 1 AS pos, epoch * steps_per_epoch + pos // 8 + 1 AS step, line_id
FROM (SELECT *, unnest(range(200 // steps_per_epoch + 1)) AS epoch FROM sized)
WINDOW w AS (PARTITION BY dataset, epoch ORDER BY left(md5((42 + epoch) || ':' || line_id), 15), line_id)
QUALIFY step <= 200
