-- Purchases up to a day after two back-to-back failed logins of the same user.
WITH alerts AS (
    SELECT user_id, epoch_s AS alert_s
    FROM login_events
    WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
    WINDOW own AS (PARTITION BY user_id ORDER BY epoch_s, seq)
    QUALIFY event_type = 'fail' AND lag(event_type) OVER own = 'fail'
        AND epoch_s - lag(epoch_s) OVER own <= 2
)
SELECT seq, user_id, item_id, epoch_s AS buy_s, count(*) AS alerts, max(alert_s) AS last_alert_s
FROM behavior_events JOIN alerts USING (user_id)
WHERE behavior = 'buy' AND epoch_s - alert_s BETWEEN 0 AND 86400
GROUP BY ALL
