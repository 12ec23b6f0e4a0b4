-- Addresses with failures on ten or more accounts in ten minutes.
SELECT (floor(epoch_s / 600)::BIGINT + 1) * 600 AS window_end, ip, count(*) AS attempts,
       count(*) FILTER (event_type = 'fail') AS fails,
       count(DISTINCT user_id) FILTER (event_type = 'fail') AS failed_users
FROM login_events
WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL AND ip <> ''
GROUP BY window_end, ip
HAVING failed_users >= 10
