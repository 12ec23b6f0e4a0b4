-- Ordered pairs of items with at least two shared buyers, from every basket's pairs.
WITH bought AS (
    SELECT DISTINCT user_id, item_id
    FROM behavior_events
    WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS buyers FROM bought
)
SELECT a.item_id, b.item_id AS other_item_id, count(*) AS shared_buyers,
       count(*) / a.buyers AS confidence,
       count(*) / a.buyers / (b.buyers / (SELECT count(DISTINCT user_id) FROM bought)) AS lift
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.item_id != b.item_id
GROUP BY a.item_id, b.item_id, a.buyers, b.buyers
HAVING count(*) >= 2
