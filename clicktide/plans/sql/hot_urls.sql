-- The five most requested URLs per ten minutes, sliding by five seconds.
WITH tokens AS (
    SELECT seq, list_transform(
        string_split(line, ' '),
        lambda part: regexp_replace(part, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
    ) AS token
    FROM access_log
), requests AS (
    SELECT seq, token, token[7] AS url,
           epoch(try_strptime(token[4], '%d/%m/%Y:%H:%M:%S'))::BIGINT AS epoch_s
    FROM tokens
    WHERE regexp_full_match(token[4], '\d\d/\d\d/\d{4}:\d\d:\d\d:\d\d')
      AND epoch_s IS NOT NULL AND url <> ''
), counts AS (
    SELECT (floor(epoch_s / 5)::BIGINT + step) * 5 AS window_end, url, count(*) AS cnt
    FROM requests, range(1, 121) AS steps(step)
    GROUP BY ALL
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rnk,
       url, cnt
FROM counts
QUALIFY rnk <= 5
