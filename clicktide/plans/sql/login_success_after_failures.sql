-- Successes less than a minute after an unbroken run of five or more failures.
WITH runs AS (
    SELECT *, count(*) FILTER (event_type IS DISTINCT FROM 'fail')
                  OVER (PARTITION BY user_id ORDER BY epoch_s DESC, seq DESC) AS run
    FROM login_events
    WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
), failures AS (
    SELECT user_id, run, count(*) AS fails, min(epoch_s) AS first_fail_s,
           max(epoch_s) AS last_fail_s, count(DISTINCT ip) AS fail_ips
    FROM runs
    WHERE event_type = 'fail'
    GROUP BY ALL
)
SELECT seq, user_id, ip, epoch_s AS success_s, fails, first_fail_s, fail_ips
FROM runs JOIN failures USING (user_id, run)
WHERE event_type = 'success' AND fails >= 5 AND epoch_s - last_fail_s < 60
