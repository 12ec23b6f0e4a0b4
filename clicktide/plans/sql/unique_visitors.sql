-- Different visitors per hour.
SELECT (floor(epoch_s / 3600)::BIGINT + 1) * 3600 AS window_end, count(DISTINCT user_id) AS uv
FROM behavior_events
WHERE behavior = 'pv' AND user_id IS NOT NULL AND epoch_s IS NOT NULL
GROUP BY ALL
