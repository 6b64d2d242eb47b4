SELECT
    event_id,
    impression_id,
    user_id,
    item_id,
    slot,
    (epoch_us(event_time) - epoch_us(served_at)) // 1000000 AS delay_seconds
FROM rate_events JOIN impressions USING (user_id, item_id)
WHERE event_time >= served_at AND event_time < served_at + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY served_at DESC, impression_id DESC) = 1
