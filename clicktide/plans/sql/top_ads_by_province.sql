-- The three ads with the most kept clicks per hour and province.
WITH numbered AS (
    SELECT *, DATE '1970-01-01' + floor(epoch_s / 86400)::INT AS utc_day,
           row_number() OVER (PARTITION BY user_id, ad_id, utc_day ORDER BY epoch_s, seq) AS nth
    FROM ad_clicks
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL
), counts AS (
    SELECT (floor(epoch_s / 3600)::BIGINT + 1) * 3600 AS window_end, province, ad_id, count(*) AS cnt
    FROM numbered
    WHERE nth <= 100
    GROUP BY ALL
)
SELECT window_end, province,
       row_number() OVER (PARTITION BY window_end, province ORDER BY cnt DESC, ad_id) AS rnk,
       ad_id, cnt
FROM counts
QUALIFY rnk <= 3
