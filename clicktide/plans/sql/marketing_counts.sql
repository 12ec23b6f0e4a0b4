-- Marketing events per sliding hour, by channel and behaviour and in total.
WITH counted AS (
    SELECT (floor(epoch_ms / 10000)::BIGINT + step) * 10 AS window_end, channel, behavior
    FROM marketing_events, range(1, 361) AS steps(step)
    WHERE epoch_ms IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
)
SELECT window_end - 3600 AS window_start, window_end, false AS is_total, channel, behavior,
       count(*) AS cnt
FROM counted
GROUP BY window_end, channel, behavior
UNION ALL
SELECT window_end - 3600, window_end, true, 'app marketing', 'total', count(*)
FROM counted
GROUP BY window_end
