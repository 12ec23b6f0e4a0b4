-- Per user and day, the ads clicked over the cap and the pairs of quick login failures.
WITH adjacent AS (
    SELECT *, lead(seq) OVER later AS next_seq, lead(epoch_s) OVER later AS next_s,
           lead(event_type) OVER later AS next_type
    FROM login_events
    WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
    WINDOW later AS (PARTITION BY user_id ORDER BY epoch_s, seq)
), alerts AS (
    SELECT user_id, DATE '1970-01-01' + floor(next_s / 86400)::INT AS utc_day, count(*) AS alerts
    FROM adjacent
    WHERE event_type = 'fail' AND next_type = 'fail' AND next_s - epoch_s <= 2
    GROUP BY ALL
), capped AS (
    SELECT user_id, utc_day, count(*) AS ads
    FROM (
        SELECT user_id, DATE '1970-01-01' + floor(epoch_s / 86400)::INT AS utc_day
        FROM ad_clicks
        WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL
        GROUP BY user_id, ad_id, utc_day
        HAVING count(*) > 100
    )
    GROUP BY ALL
)
SELECT user_id, utc_day, coalesce(ads, 0) AS capped_ads, coalesce(alerts, 0) AS login_alerts
FROM capped FULL JOIN alerts USING (user_id, utc_day)
