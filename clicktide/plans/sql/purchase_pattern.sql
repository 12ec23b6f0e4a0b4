-- Views followed by a cart of the same item within the hour, and any purchase after that.
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY epoch_s, seq) AS place
    FROM behavior_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
), carted AS (
    SELECT viewed.seq AS view_seq, user_id, item_id, viewed.epoch_s AS view_s,
           min(cart.epoch_s) AS cart_s, min(cart.place) AS cart_place
    FROM placed viewed JOIN placed cart USING (user_id, item_id)
    WHERE viewed.behavior = 'pv' AND cart.behavior = 'cart'
      AND cart.place > viewed.place AND cart.epoch_s < viewed.epoch_s + 3600
    GROUP BY ALL
)
SELECT view_seq, carted.user_id, carted.item_id, view_s, cart_s, min(buy.epoch_s) AS buy_s,
       CASE WHEN count(buy.seq) > 0 THEN 'complete' ELSE 'timeout' END AS status
FROM carted
LEFT JOIN (SELECT * FROM placed WHERE behavior = 'buy') buy
       ON buy.user_id = carted.user_id AND buy.item_id = carted.item_id
      AND buy.place > cart_place AND buy.epoch_s < view_s + 3600
GROUP BY ALL
