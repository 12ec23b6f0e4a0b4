-- Why each transaction fails to reconcile cleanly.
WITH paid AS (
    SELECT tx_id, count(*) AS n, min(epoch_s) AS first_s
    FROM order_events WHERE tx_id <> '' AND epoch_s IS NOT NULL GROUP BY tx_id
), received AS (
    SELECT tx_id, count(*) AS n, min(epoch_s) AS first_s
    FROM pay_receipts WHERE tx_id <> '' AND epoch_s IS NOT NULL GROUP BY tx_id
), compared AS (
    SELECT tx_id, coalesce(paid.n, 0) AS pays, coalesce(received.n, 0) AS receipts,
           received.first_s - paid.first_s AS lag_s
    FROM paid FULL JOIN received USING (tx_id)
)
SELECT tx_id,
       CASE WHEN receipts = 0 THEN 'no_receipt' WHEN pays = 0 THEN 'no_payment'
            WHEN lag_s < -5 THEN 'receipt_early' WHEN lag_s > 5 THEN 'receipt_late'
            WHEN pays > 1 OR receipts > 1 THEN 'repeated' END AS reason,
       pays, receipts, lag_s
FROM compared
WHERE reason IS NOT NULL
