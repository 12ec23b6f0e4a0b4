-- The median and the longest gap between neighbouring events of an hour, channel and behaviour.
WITH gaps AS (
    SELECT (floor(epoch_ms / 3600000)::BIGINT + 1) * 3600 AS window_end, channel, behavior,
           epoch_ms - lag(epoch_ms) OVER (
               PARTITION BY floor(epoch_ms / 3600000), channel, behavior ORDER BY epoch_ms
           ) AS gap
    FROM marketing_events
    WHERE epoch_ms IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
)
SELECT window_end, channel, behavior, count(*) AS cnt,
       median(gap)::DOUBLE AS median_gap_ms, max(gap) AS max_gap_ms
FROM gaps
GROUP BY ALL
