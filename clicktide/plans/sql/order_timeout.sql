-- Each order creation with its next payment, if that came in less than 900 seconds.
SELECT created.seq AS create_seq, created.order_id, created.epoch_s AS create_s,
       min(paid.epoch_s) AS pay_s,
       CASE WHEN count(paid.seq) > 0 THEN 'payed' ELSE 'timeout' END AS status
FROM order_events created
LEFT JOIN (SELECT * FROM order_events WHERE event_type = 'pay') paid
       ON paid.order_id = created.order_id AND paid.epoch_s < created.epoch_s + 900
      AND (paid.epoch_s, paid.seq) > (created.epoch_s, created.seq)
WHERE created.event_type = 'create' AND created.order_id IS NOT NULL AND created.epoch_s IS NOT NULL
GROUP BY created.seq, created.order_id, created.epoch_s
