-- Kept and dropped clicks per ad and day, and the purchases credited to the kept ones.
WITH numbered AS (
    SELECT *, DATE '1970-01-01' + floor(epoch_s / 86400)::INT AS utc_day,
           row_number() OVER (PARTITION BY user_id, ad_id, utc_day ORDER BY epoch_s, seq) AS nth
    FROM ad_clicks
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL
), credited AS (
    SELECT click.ad_id, max(click.utc_day) AS utc_day
    FROM behavior_events bought
    JOIN numbered click ON click.user_id = bought.user_id AND click.ad_id = bought.item_id
    WHERE behavior = 'buy' AND nth <= 100 AND bought.epoch_s - click.epoch_s BETWEEN 0 AND 3600
    GROUP BY bought.seq, click.ad_id
), tallies AS (
    SELECT ad_id, utc_day, count(*) FILTER (nth <= 100) AS kept,
           count(*) FILTER (nth > 100) AS dropped
    FROM numbered
    GROUP BY ALL
)
SELECT tallies.*, count(credited.ad_id) AS purchases
FROM tallies LEFT JOIN credited USING (ad_id, utc_day)
GROUP BY ALL
