-- Kept clicks per province and hour, sliding by five seconds.
WITH numbered AS (
    SELECT *, DATE '1970-01-01' + floor(epoch_s / 86400)::INT AS utc_day,
           row_number() OVER (PARTITION BY user_id, ad_id, utc_day ORDER BY epoch_s, seq) AS nth
    FROM ad_clicks
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT (floor(epoch_s / 5)::BIGINT + step) * 5 AS window_end, province, count(*) AS cnt
FROM numbered, range(1, 721) AS steps(step)
WHERE nth <= 100
GROUP BY ALL
