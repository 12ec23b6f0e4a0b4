-- Views, visitors, purchases and buyers per hour, per day and overall.
WITH timed AS (
    SELECT *, floor(epoch_s / 3600)::BIGINT * 3600 AS hour_s,
           floor(epoch_s / 86400)::BIGINT * 86400 AS day_s
    FROM behavior_events
    WHERE behavior IN ('pv', 'buy') AND epoch_s IS NOT NULL
)
SELECT CASE WHEN grouping(hour_s) = 0 THEN 'hour' WHEN grouping(day_s) = 0 THEN 'day' ELSE 'all'
       END AS grain,
       coalesce(hour_s, day_s) AS start_s,
       count(*) FILTER (behavior = 'pv') AS views,
       count(DISTINCT user_id) FILTER (behavior = 'pv') AS visitors,
       count(*) FILTER (behavior = 'buy') AS buys,
       count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers,
       views / nullif(visitors, 0) AS views_per_visitor
FROM timed
GROUP BY GROUPING SETS ((hour_s), (day_s), ())
