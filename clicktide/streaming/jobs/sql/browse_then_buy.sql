-- Two views, at once a cart or favourite, and later a purchase, all within half an hour.
WITH ahead AS (
    SELECT *, row_number() OVER later AS place,
           lead({'seq': seq, 'epoch_s': epoch_s, 'behavior': behavior}, 1) OVER later AS one_on,
           lead({'seq': seq, 'epoch_s': epoch_s, 'behavior': behavior}, 2) OVER later AS two_on
    FROM behavior_events
    WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
    WINDOW later AS (PARTITION BY user_id ORDER BY epoch_s, seq)
), attempts AS (
    SELECT user_id, seq, epoch_s, place,
           CASE WHEN one_on.epoch_s < epoch_s + 1800 THEN one_on END AS again,
           CASE WHEN two_on.epoch_s < epoch_s + 1800 THEN two_on END AS interest
    FROM ahead
    WHERE behavior = 'pv'
      AND (again IS NULL OR again['behavior'] = 'pv')
      AND (interest IS NULL OR interest['behavior'] IN ('cart', 'fav'))
)
SELECT attempt.user_id, attempt.seq AS first_seq,
       coalesce(buy.seq, interest.seq, again.seq, attempt.seq) AS last_seq,
       attempt.epoch_s AS first_s,
       coalesce(buy.epoch_s, interest.epoch_s, again.epoch_s, attempt.epoch_s) AS last_s,
       list_count([attempt.seq, again.seq, interest.seq, buy.seq])::INT AS events,
       ['browse', 'browse', 'interest', 'purchase'][events] AS last_step,
       CASE WHEN buy.seq IS NULL THEN 'timeout' ELSE 'complete' END AS status
FROM attempts attempt
LEFT JOIN (SELECT * FROM ahead WHERE behavior = 'buy') buy
       ON buy.user_id = attempt.user_id AND buy.place > attempt.place + 2
      AND buy.epoch_s < attempt.epoch_s + 1800
QUALIFY row_number() OVER (PARTITION BY attempt.seq ORDER BY buy.place) = 1
