-- How far each feed's rows lag behind the newest one that arrived before them.
WITH arrivals AS (
    SELECT 'marketing_events' AS feed, seq, epoch_ms FROM marketing_events
    UNION ALL SELECT 'behavior_events', seq, epoch_s * 1000 FROM behavior_events
    UNION ALL SELECT 'ad_clicks', seq, epoch_s * 1000 FROM ad_clicks
    UNION ALL SELECT 'login_events', seq, epoch_s * 1000 FROM login_events
    UNION ALL SELECT 'order_events', seq, epoch_s * 1000 FROM order_events
    UNION ALL SELECT 'pay_receipts', seq, epoch_s * 1000 FROM pay_receipts
), lags AS (
    SELECT feed, max(epoch_ms) OVER (PARTITION BY feed ORDER BY seq) - epoch_ms AS lag_ms
    FROM arrivals
    WHERE epoch_ms IS NOT NULL
)
SELECT feed, count(lag_ms) AS timed, count(*) FILTER (lag_ms > 0) AS behind,
       count(*) FILTER (lag_ms > 1000) AS over_1s, count(*) FILTER (lag_ms > 5000) AS over_5s,
       count(*) FILTER (lag_ms > 60000) AS over_60s, coalesce(max(lag_ms), 0) AS max_lag_ms
FROM unnest([
    'behavior_events', 'ad_clicks', 'marketing_events', 'login_events', 'order_events',
    'pay_receipts'
]) AS feeds(feed)
LEFT JOIN lags USING (feed)
GROUP BY feed
