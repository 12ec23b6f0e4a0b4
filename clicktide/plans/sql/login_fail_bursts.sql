-- Bursts of failures, found by walking through each user's attempts one by one.
WITH RECURSIVE ordered AS MATERIALIZED (
    SELECT user_id, epoch_s, event_type IS NOT DISTINCT FROM 'fail' AS triggers,
           row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS place
    FROM login_events
    WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
), walk AS (
    SELECT *, CASE WHEN triggers THEN epoch_s END AS first_s, place AS opener
    FROM ordered
    WHERE place = 1
    UNION ALL
    SELECT event.*,
           CASE WHEN NOT event.triggers THEN NULL
                WHEN event.epoch_s <= first_s + 2 THEN first_s ELSE event.epoch_s END,
           CASE WHEN event.epoch_s <= first_s + 2 THEN opener ELSE event.place END
    FROM walk
    JOIN ordered event
      ON event.user_id = walk.user_id AND event.place = walk.place + 1
), bursts AS (
    SELECT user_id, min(first_s) AS first_s, max(epoch_s) AS last_s, count(*) AS size
    FROM walk
    GROUP BY user_id, opener
    HAVING bool_and(triggers)
)
SELECT user_id, first_s AS first_fail_s, last_s AS last_fail_s, size AS fails,
       'login fail in 2 seconds for ' || size || ' times.' AS msg
FROM bursts
WHERE size >= 2
