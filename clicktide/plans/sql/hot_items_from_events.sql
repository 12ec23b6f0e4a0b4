-- The three most viewed values of the JSON property k per sliding hour.
WITH views AS (
    SELECT epoch(date_trunc('second', ts)) AS epoch_s,
           CASE WHEN try(json_type(props, '$.k')) IN ('BIGINT', 'UBIGINT')
                THEN try(json_extract_string(props, '$.k')::BIGINT) END AS item_id
    FROM events
    WHERE event_type = 'view' AND ts IS NOT NULL
), counts AS (
    SELECT (floor(epoch_s / 300)::BIGINT + step) * 300 AS window_end, item_id, count(*) AS cnt
    FROM views, range(1, 13) AS steps(step)
    WHERE item_id IS NOT NULL
    GROUP BY ALL
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rnk,
       item_id, cnt
FROM counts
QUALIFY rnk <= 3
