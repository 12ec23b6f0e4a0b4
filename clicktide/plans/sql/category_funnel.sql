-- Users per day and category who viewed, then showed interest, then bought.
WITH placed AS (
    SELECT *, DATE '1970-01-01' + floor(epoch_s / 86400)::INT AS utc_day,
           row_number() OVER (ORDER BY epoch_s, seq) AS place
    FROM behavior_events
    WHERE user_id IS NOT NULL AND category_id IS NOT NULL AND epoch_s IS NOT NULL
), framed AS (
    SELECT *, min(place) FILTER (behavior = 'pv') OVER journey AS first_view,
           max(place) FILTER (behavior = 'buy') OVER journey AS last_buy
    FROM placed
    WINDOW journey AS (PARTITION BY user_id, category_id, utc_day)
)
SELECT utc_day, category_id, count(DISTINCT user_id) AS viewers,
       count(DISTINCT user_id) FILTER (behavior IN ('cart', 'fav')) AS interested,
       count(DISTINCT user_id) FILTER (behavior IN ('cart', 'fav') AND place < last_buy) AS buyers
FROM framed
WHERE place >= first_view
GROUP BY ALL
