-- Each order's status from its earliest creation and payment.
SELECT *, CASE WHEN pay_s IS NULL THEN 'timeout'
               WHEN create_s IS NULL THEN 'payed but not created'
               WHEN pay_s <= create_s + 900 THEN 'payed'
               ELSE 'payed but already timeout' END AS status
FROM (
    SELECT order_id, min(epoch_s) FILTER (event_type = 'create') AS create_s,
           min(epoch_s) FILTER (event_type = 'pay') AS pay_s
    FROM order_events
    WHERE event_type IN ('create', 'pay') AND order_id IS NOT NULL AND epoch_s IS NOT NULL
    GROUP BY order_id
)
