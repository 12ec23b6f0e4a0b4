-- Views and different visitors per hour and category.
SELECT (floor(epoch_s / 3600)::BIGINT + 1) * 3600 AS window_end, category_id, count(*) AS views,
       count(DISTINCT user_id) AS visitors
FROM behavior_events
WHERE behavior = 'pv' AND epoch_s IS NOT NULL
GROUP BY ALL
