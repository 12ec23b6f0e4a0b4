-- Accounts connected through the addresses of their failed logins.
WITH RECURSIVE failures AS MATERIALIZED (
    SELECT DISTINCT user_id, ip
    FROM login_events
    WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip <> ''
), spokes AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY ip) AS hub FROM failures
), links AS MATERIALIZED (
    SELECT user_id AS one, hub AS other FROM spokes UNION SELECT hub, user_id FROM spokes
), reach AS (
    SELECT user_id, user_id AS origin FROM spokes GROUP BY user_id HAVING min(hub) = user_id
    UNION
    SELECT other, origin FROM reach JOIN links ON one = user_id WHERE other > origin
), members AS (
    SELECT user_id, min(origin) AS ring_id FROM reach GROUP BY user_id
), rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT ip) AS ring_ips
    FROM members JOIN failures USING (user_id)
    GROUP BY ring_id
)
SELECT user_id, ring_id, ring_users, ring_ips FROM members JOIN rings USING (ring_id)
