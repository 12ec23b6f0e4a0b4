-- The five most viewed items per hour, sliding by five minutes.
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rnk,
       item_id, cnt
FROM (
    SELECT (floor(epoch_s / 300)::BIGINT + step) * 300 AS window_end, item_id, count(*) AS cnt
    FROM behavior_events, range(1, 13) AS steps(step)
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
    GROUP BY ALL
)
QUALIFY rnk <= 5
