-- Each marketing event once.
SELECT DISTINCT user_id, behavior, channel, epoch_ms
FROM marketing_events
WHERE epoch_ms IS NOT NULL
