-- The five best-selling categories per sliding hour, by buys and then carts; ties share a place.
WITH counts AS (
    SELECT (floor(epoch_s / 300)::BIGINT + step) * 300 AS window_end, category_id,
           count(*) FILTER (behavior = 'buy') AS buys, count(*) FILTER (behavior = 'cart') AS carts
    FROM behavior_events, range(1, 13) AS steps(step)
    WHERE category_id IS NOT NULL AND epoch_s IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY window_end ORDER BY buys DESC, carts DESC) AS place
FROM counts
QUALIFY buys > 0 AND place <= 5
