-- Each transaction's first payment and first receipt, matched if within five seconds.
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
), matches AS (
    SELECT tx_id, 'matched' AS status, order_id, pay_s, pay_channel, receipt_s
    FROM pays JOIN receipts USING (tx_id)
    WHERE abs(receipt_s - pay_s) <= 5
)
SELECT * FROM matches
UNION ALL
SELECT tx_id, 'unmatched_pay', order_id, pay_s, NULL, NULL
FROM pays ANTI JOIN matches USING (tx_id)
UNION ALL
SELECT tx_id, 'unmatched_receipt', NULL, NULL, pay_channel, receipt_s
FROM receipts ANTI JOIN matches USING (tx_id)
