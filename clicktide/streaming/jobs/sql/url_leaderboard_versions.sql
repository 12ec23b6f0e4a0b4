-- Every different state of each window's URL leaderboard, by the second of log time.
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
), counted AS (
    SELECT (floor(epoch_s / 5)::BIGINT + step) * 5 AS window_end, url,
           greatest(mark, window_end) AS arrived_s
    FROM marked, range(1, 121) AS steps(step)
    WHERE arrived_s < window_end + 61
), places AS (
    SELECT window_end, as_of_s, url, count(*) AS cnt,
           row_number() OVER (PARTITION BY window_end, as_of_s ORDER BY count(*) DESC, url) AS rnk
    FROM counted
    JOIN (SELECT DISTINCT window_end, arrived_s AS as_of_s FROM counted) USING (window_end)
    WHERE arrived_s <= as_of_s
    GROUP BY window_end, as_of_s, url
    QUALIFY rnk <= 5
), boards AS (
    SELECT window_end, as_of_s, concat_ws(
        chr(10),
        '时间：' || strftime(make_timestamp(window_end * 1000000), '%Y-%m-%d %H:%M:%S.0'),
        string_agg('NO' || rnk || ': URL=' || url || ' 访问量=' || cnt, chr(10) ORDER BY rnk),
        repeat('=', 29)
    ) AS board
    FROM places
    GROUP BY window_end, as_of_s
), changed AS (
    SELECT * FROM boards
    QUALIFY board IS DISTINCT FROM lag(board) OVER (PARTITION BY window_end ORDER BY as_of_s)
)
SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY as_of_s))::INT AS version,
       as_of_s, board
FROM changed
