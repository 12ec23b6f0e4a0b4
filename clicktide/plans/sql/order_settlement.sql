-- Each order's status, and how many of its transactions have a receipt within five seconds.
WITH statuses AS (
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
), pays AS (
    SELECT order_id, tx_id, EXISTS (
        SELECT 1 FROM pay_receipts receipt
        WHERE receipt.tx_id = pay.tx_id AND abs(receipt.epoch_s - pay.epoch_s) <= 5
    ) AS has_receipt
    FROM order_events pay
    WHERE event_type = 'pay' AND epoch_s IS NOT NULL AND tx_id <> ''
)
SELECT order_id, status, count(DISTINCT tx_id) AS tx_count,
       count(DISTINCT tx_id) FILTER (has_receipt) AS confirmed,
       status = 'payed' AND confirmed > 0 AS settled
FROM statuses LEFT JOIN pays USING (order_id)
GROUP BY order_id, status
