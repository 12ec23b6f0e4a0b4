-- Visits separated by more than half an hour, with their different items.
WITH gaps AS (
    SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS gap_s
    FROM behavior_events
    WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
), visits AS (
    SELECT *, count(*) FILTER (gap_s > 1800)
                  OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS visit
    FROM gaps
)
SELECT user_id, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS cnt,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys,
       count(DISTINCT item_id) AS distinct_items
FROM visits
GROUP BY user_id, visit
