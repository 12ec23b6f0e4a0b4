-- Each window's requests by when they arrived: before its result, in its grace, or after.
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
), marked AS (
    SELECT seq, url, epoch_s,
           max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM requests
)
SELECT window_end,
       count(*) FILTER (mark IS NULL OR mark <= window_end) AS on_time,
       count(*) FILTER (mark - window_end BETWEEN 1 AND 60) AS revising,
       count(*) FILTER (mark - window_end > 60) AS lost
FROM (
    SELECT mark, (floor(epoch_s / 5)::BIGINT + step) * 5 AS window_end
    FROM marked, range(1, 121) AS steps(step)
)
GROUP BY window_end
