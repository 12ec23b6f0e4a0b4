-- First receipts per hour and channel, by their lag behind the first payment.
WITH pays AS (
    SELECT tx_id, order_id, epoch_s AS pay_s
    FROM order_events
    WHERE tx_id <> '' AND epoch_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) = 1
), receipts AS (
    SELECT tx_id, pay_channel, epoch_s AS receipt_s
    FROM pay_receipts
    WHERE tx_id <> '' AND epoch_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) = 1
)
SELECT (floor(receipt_s / 3600)::BIGINT + 1) * 3600 AS window_end, pay_channel,
       count(*) AS receipts, count(*) FILTER (abs(receipt_s - pay_s) <= 5) AS matched,
       count(*) FILTER (pay_s IS NULL) AS orphans,
       avg(receipt_s - pay_s) AS mean_lag_s, max(receipt_s - pay_s) AS max_lag_s
FROM receipts LEFT JOIN pays USING (tx_id)
GROUP BY ALL
