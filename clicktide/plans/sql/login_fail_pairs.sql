-- Adjacent failures at most two seconds apart.
WITH adjacent AS (
    SELECT *, lead(seq) OVER later AS next_seq, lead(epoch_s) OVER later AS next_s,
           lead(event_type) OVER later AS next_type
    FROM login_events
    WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
    WINDOW later AS (PARTITION BY user_id ORDER BY epoch_s, seq)
)
SELECT seq AS first_seq, user_id, epoch_s AS first_fail_s,
       next_s AS last_fail_s, 'login fail' AS msg
FROM adjacent
WHERE event_type = 'fail' AND next_type = 'fail' AND next_s - epoch_s <= 2
