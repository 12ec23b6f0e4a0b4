-- One warning per user, ad and day over the cap.
WITH numbered AS (
    SELECT *, DATE '1970-01-01' + floor(epoch_s / 86400)::INT AS utc_day,
           row_number() OVER (PARTITION BY user_id, ad_id, utc_day ORDER BY epoch_s, seq) AS nth
    FROM ad_clicks
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT user_id, ad_id, utc_day, epoch_s AS warned_s,
       (floor(epoch_s / 86400)::BIGINT + 1) * 86400 AS reset_s, 'Click over 100 times today.' AS msg
FROM numbered
WHERE nth = 101
