-- The four logins of each "three failures in a row, then a success within a minute" of an address.
WITH logins AS (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY epoch_s, seq) AS n
    FROM login_events
    WHERE epoch_s IS NOT NULL AND ip != ''
), runs AS (
    SELECT * FROM logins
    QUALIFY count(*) FILTER (event_type = 'fail') OVER (
        PARTITION BY ip ORDER BY n ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
    ) = 3
), matches AS (
    SELECT runs.seq AS first_seq, runs.ip, unnest([1, 2, 3, 4])::BIGINT AS nth,
           unnest([runs.n, runs.n + 1, runs.n + 2, entry.n]) AS n
    FROM runs ASOF JOIN (FROM logins WHERE event_type = 'success') AS entry
        ON runs.ip = entry.ip AND runs.n < entry.n
    WHERE entry.epoch_s < runs.epoch_s + 60
)
SELECT first_seq, nth, if(nth < 4, 'fails', 'entry') AS step, seq, user_id, ip, event_type, epoch_s
FROM matches JOIN logins USING (ip, n)
