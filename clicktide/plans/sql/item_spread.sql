-- The exponential of the entropy of each category's hourly views over its items.
WITH shares AS (
    SELECT *, views / sum(views) OVER (PARTITION BY window_end, category_id) AS p
    FROM (
        SELECT (floor(epoch_s / 3600)::BIGINT + 1) * 3600 AS window_end, category_id, item_id,
               count(*) AS views
        FROM behavior_events
        WHERE behavior = 'pv'
          AND item_id IS NOT NULL AND category_id IS NOT NULL AND epoch_s IS NOT NULL
        GROUP BY ALL
    )
)
SELECT window_end, category_id, sum(views)::BIGINT AS cnt, count(*) AS distinct_items,
       exp(-sum(p * ln(p))) AS effective_items
FROM shares
GROUP BY ALL
