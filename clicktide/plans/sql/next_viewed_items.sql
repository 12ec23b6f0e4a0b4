-- The five items that the most visitors view right after each item.
WITH adjacent AS (
    SELECT user_id, item_id, lead(item_id) OVER later AS next_item_id,
           lead(epoch_s) OVER later - epoch_s AS gap_s
    FROM behavior_events
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
    WINDOW later AS (PARTITION BY user_id ORDER BY epoch_s, seq)
), routes AS (
    SELECT item_id, next_item_id, count(DISTINCT user_id) AS visitors, count(*) AS moves
    FROM adjacent
    WHERE gap_s <= 1800 AND next_item_id <> item_id
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY visitors DESC, next_item_id) AS rnk,
       next_item_id, visitors, moves
FROM routes
QUALIFY rnk <= 5
