-- Every click with its number among the user's clicks on that ad that day, and its verdict.
WITH numbered AS (
    SELECT *, DATE '1970-01-01' + floor(epoch_s / 86400)::INT AS utc_day,
           row_number() OVER (PARTITION BY user_id, ad_id, utc_day ORDER BY epoch_s, seq) AS nth
    FROM ad_clicks
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT seq, ad_clicks.user_id, ad_clicks.ad_id, ad_clicks.epoch_s, nth,
       CASE WHEN nth IS NULL THEN 'invalid' WHEN nth <= 100 THEN 'kept'
            WHEN nth = 101 THEN 'warning' ELSE 'dropped' END AS verdict
FROM ad_clicks LEFT JOIN numbered USING (seq)
