-- The mean time of each item's views per hour.
SELECT (floor(epoch_s / 3600)::BIGINT + 1) * 3600 AS window_end, item_id, count(*) AS cnt,
       avg(epoch_s) AS mean_s, (sum(epoch_s) // count(*))::BIGINT AS whole_mean_s
FROM behavior_events
WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
GROUP BY ALL
