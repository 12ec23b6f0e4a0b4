-- The hour's different visitors so far, after each arriving view.
WITH views AS (
    SELECT seq, (floor(epoch_s / 3600)::BIGINT + 1) * 3600 AS window_end, user_id
    FROM behavior_events
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND epoch_s IS NOT NULL
), flagged AS (
    SELECT *, (seq = min(seq) OVER (PARTITION BY window_end, user_id))::INT AS is_first FROM views
)
SELECT seq, window_end, (sum(is_first) OVER (PARTITION BY window_end ORDER BY seq))::BIGINT AS uv
FROM flagged
