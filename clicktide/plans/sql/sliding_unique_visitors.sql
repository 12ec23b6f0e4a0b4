-- Different visitors per hour, sliding by five minutes.
SELECT (floor(epoch_s / 300)::BIGINT + step) * 300 AS window_end, count(DISTINCT user_id) AS uv
FROM behavior_events, range(1, 13) AS steps(step)
WHERE behavior = 'pv' AND user_id IS NOT NULL AND epoch_s IS NOT NULL
GROUP BY ALL
