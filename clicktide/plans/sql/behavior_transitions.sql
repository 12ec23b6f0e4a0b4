-- How often and how soon one behaviour directly follows another.
WITH adjacent AS (
    SELECT behavior AS from_behavior, lead(behavior) OVER later AS to_behavior,
           lead(epoch_s) OVER later - epoch_s AS gap_s
    FROM behavior_events
    WHERE user_id IS NOT NULL AND behavior IS NOT NULL AND epoch_s IS NOT NULL
    WINDOW later AS (PARTITION BY user_id ORDER BY epoch_s, seq)
)
SELECT from_behavior, to_behavior, count(*) AS cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY from_behavior) AS share, avg(gap_s) AS mean_gap_s
FROM adjacent
WHERE gap_s <= 1800
GROUP BY from_behavior, to_behavior
