WITH known AS (
    SELECT * FROM valid_events WHERE greatest(event_time, arrived_at) <= TIMESTAMP '2025-03-15'
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT user_id, item_id, rating, event_time AS updated_at FROM known WHERE kind = 'rate'
UNION ALL
SELECT user_id, item_id, rating, NULL FROM clean_ratings ANTI JOIN known USING (user_id, item_id)
