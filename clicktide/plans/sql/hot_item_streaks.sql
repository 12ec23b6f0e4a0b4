-- Runs of consecutive windows in which an item is among the top three.
WITH ranked AS (
    SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rnk,
           item_id, cnt
    FROM (
        SELECT (floor(epoch_s / 300)::BIGINT + step) * 300 AS window_end, item_id, count(*) AS cnt
        FROM behavior_events, range(1, 13) AS steps(step)
        WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
        GROUP BY ALL
    )
    QUALIFY rnk <= 3
), marked AS (
    SELECT *, window_end - 300 * row_number() OVER (PARTITION BY item_id ORDER BY window_end) AS run
    FROM ranked
)
SELECT item_id, min(window_end) AS first_end, max(window_end) AS last_end, count(*) AS n_windows,
       min(rnk) AS best_rnk, max(cnt) AS peak_cnt
FROM marked
GROUP BY item_id, run
