-- Carts without a purchase in the hour, found by walking through the events one by one.
WITH RECURSIVE ordered AS MATERIALIZED (
    SELECT user_id, item_id, epoch_s, behavior = 'cart' AS triggers,
           row_number() OVER (PARTITION BY user_id, item_id ORDER BY epoch_s, seq) AS place
    FROM behavior_events
    WHERE behavior IN ('cart', 'buy')
      AND user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
), walk AS (
    SELECT *, CASE WHEN triggers THEN epoch_s END AS first_s, place AS opener
    FROM ordered
    WHERE place = 1
    UNION ALL
    SELECT event.*,
           CASE WHEN NOT event.triggers THEN NULL
                WHEN event.epoch_s <= first_s + 3600 THEN first_s ELSE event.epoch_s END,
           CASE WHEN event.epoch_s <= first_s + 3600 THEN opener ELSE event.place END
    FROM walk
    JOIN ordered event
      ON event.user_id = walk.user_id AND event.item_id = walk.item_id AND event.place = walk.place + 1
), bursts AS (
    SELECT user_id, item_id, min(first_s) AS first_s, max(epoch_s) AS last_s, count(*) AS size
    FROM walk
    GROUP BY user_id, item_id, opener
    HAVING bool_and(triggers)
)
SELECT user_id, item_id, first_s AS cart_s, first_s + 3600 AS deadline_s, size AS carts
FROM bursts
