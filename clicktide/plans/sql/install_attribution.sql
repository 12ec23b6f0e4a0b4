-- Each install with the device's last click in the day before it.
WITH tracked AS (
    SELECT *, row_number() OVER (ORDER BY epoch_ms, seq) AS place
    FROM (SELECT DISTINCT * FROM marketing_events)
    WHERE epoch_ms IS NOT NULL AND user_id <> '00000000-0000-0000-0000-000000000000'
)
SELECT installed.seq, installed.user_id, installed.epoch_ms AS install_ms,
       click.seq IS NOT NULL AS attributed, click.epoch_ms AS click_ms,
       click.channel AS click_channel
FROM (SELECT * FROM tracked WHERE behavior = 'INSTALL') installed
LEFT JOIN (SELECT * FROM tracked WHERE behavior = 'CLICK') click
       ON click.user_id = installed.user_id AND click.place < installed.place
      AND click.epoch_ms >= installed.epoch_ms - 86400000
QUALIFY row_number() OVER (PARTITION BY installed.seq ORDER BY click.place DESC) = 1
