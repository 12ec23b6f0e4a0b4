-- Payments with their receipts from three seconds before to five after.
SELECT pay.seq AS pay_seq, receipt.seq AS receipt_seq, tx_id, order_id, event_type,
       pay.epoch_s AS pay_s, pay_channel, receipt.epoch_s AS receipt_s
FROM order_events pay JOIN pay_receipts receipt USING (tx_id)
WHERE tx_id <> '' AND receipt.epoch_s - pay.epoch_s BETWEEN -3 AND 5
