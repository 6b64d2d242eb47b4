WITH marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS pause
    FROM rate_events
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTES)
            OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS session
    FROM marked
)
SELECT
    user_id,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS n_events,
    count(DISTINCT item_id) AS n_items,
    last(item_id ORDER BY event_time, event_id) AS last_item_id
FROM numbered
GROUP BY user_id, session
