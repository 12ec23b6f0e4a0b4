-- Marketing events per sliding hour.
WITH counted AS (
    SELECT (floor(epoch_ms / 10000)::BIGINT + step) * 10 AS window_end, channel, behavior
    FROM marketing_events, range(1, 361) AS steps(step)
    WHERE epoch_ms IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
)
SELECT window_end - 3600 AS window_start, window_end, 'app marketing' AS channel,
       'total' AS behavior, count(*) AS cnt
FROM counted
GROUP BY window_end
