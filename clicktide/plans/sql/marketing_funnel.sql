-- Devices per channel of their first click that went on through each later step.
WITH tracked AS (
    SELECT *, row_number() OVER (ORDER BY epoch_ms, seq) AS place
    FROM (SELECT DISTINCT * FROM marketing_events)
    WHERE epoch_ms IS NOT NULL AND user_id <> '00000000-0000-0000-0000-000000000000'
), clicks AS (
    SELECT user_id, channel, place FROM tracked WHERE behavior = 'CLICK'
    QUALIFY place = min(place) OVER (PARTITION BY user_id)
), downloads AS (
    SELECT user_id, min(tracked.place) AS place
    FROM tracked JOIN clicks USING (user_id)
    WHERE behavior = 'DOWNLOAD' AND tracked.place > clicks.place
    GROUP BY user_id
), installs AS (
    SELECT user_id, min(tracked.place) AS place
    FROM tracked JOIN downloads USING (user_id)
    WHERE behavior = 'INSTALL' AND tracked.place > downloads.place
    GROUP BY user_id
), uninstalls AS (
    SELECT user_id, min(tracked.place) AS place
    FROM tracked JOIN installs USING (user_id)
    WHERE behavior = 'UNINSTALL' AND tracked.place > installs.place
    GROUP BY user_id
)
SELECT channel, count(*) AS clicked, count(downloads.place) AS downloaded,
       count(installs.place) AS installed, count(uninstalls.place) AS uninstalled
FROM clicks
LEFT JOIN downloads USING (user_id)
LEFT JOIN installs USING (user_id)
LEFT JOIN uninstalls USING (user_id)
GROUP BY channel
