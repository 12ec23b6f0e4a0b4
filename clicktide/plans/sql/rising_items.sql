-- The five items per hour that gained most views on the hour before.
WITH hourly AS (
    SELECT (floor(epoch_s / 3600)::BIGINT + 1) * 3600 AS window_end, item_id, count(*) AS cnt
    FROM behavior_events
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
    GROUP BY ALL
), gains AS (
    SELECT this.*, coalesce(prior.cnt, 0) AS prev_cnt, this.cnt - coalesce(prior.cnt, 0) AS gain
    FROM hourly this
    LEFT JOIN hourly prior
           ON prior.item_id = this.item_id AND prior.window_end = this.window_end - 3600
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id) AS rnk,
       item_id, cnt, prev_cnt, gain
FROM gains
WHERE gain > 0
QUALIFY rnk <= 5
