-- Requests that arrived after all of their windows were final.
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
SELECT seq, url, epoch_s, mark - epoch_s AS behind_s
FROM marked
WHERE mark >= floor(epoch_s / 5)::BIGINT * 5 + 600 + 61
