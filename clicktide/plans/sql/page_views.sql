-- Page views per hour.
SELECT (floor(epoch_s / 3600)::BIGINT + 1) * 3600 AS window_end, count(*) AS cnt
FROM behavior_events
WHERE behavior = 'pv' AND epoch_s IS NOT NULL
GROUP BY ALL
