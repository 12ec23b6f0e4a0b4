-- Each change of an order's status. It is judged after each of its own rows, and at the last
-- clock reading before its next row or the end, since in between a status can only appear.
WITH clocked AS (
    SELECT *, max(epoch_s) OVER (ORDER BY seq) AS clock_s,
           max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_s
    FROM order_events
), known AS (
    SELECT order_id, seq,
           min(epoch_s) FILTER (event_type = 'create') OVER own AS create_s,
           min(epoch_s) FILTER (event_type = 'pay') OVER own AS pay_s,
           [clock_s, coalesce(lead(mark_s) OVER own, 9223372036854775807)] AS readings
    FROM clocked
    WHERE order_id IS NOT NULL
    WINDOW own AS (PARTITION BY order_id ORDER BY seq)
), judged AS (
    SELECT order_id, seq, reading, create_s, pay_s, CASE
        WHEN pay_s <= create_s + 900 THEN 'payed'
        WHEN pay_s > create_s + 900 THEN 'payed but already timeout'
        WHEN reading > create_s + 900 THEN 'timeout'
        WHEN reading > pay_s THEN 'payed but not created'
    END AS status
    FROM known, unnest(readings) AS times(reading)
), changes AS (
    SELECT * FROM judged
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY seq, reading)
)
SELECT order_id, row_number() OVER own AS version, status, create_s, pay_s,
       lead(status) OVER own AS superseded_by
FROM changes
WINDOW own AS (PARTITION BY order_id ORDER BY seq, reading)
