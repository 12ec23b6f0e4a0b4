-- Each hour's views, split by whether a later event had already closed the hour.
WITH marked AS (
    SELECT behavior, (floor(epoch_s / 3600)::BIGINT + 1) * 3600 AS window_end,
           max(epoch_s) OVER (ORDER BY seq) AS newest_s
    FROM behavior_events
    WHERE epoch_s IS NOT NULL
)
SELECT window_end, count(*) FILTER (newest_s < window_end) AS cnt,
       count(*) FILTER (newest_s >= window_end) AS late_cnt
FROM marked
WHERE behavior = 'pv'
GROUP BY window_end
