WITH steps AS (
    SELECT item_id, lead(item_id) OVER in_order AS next_item_id, lead(event_time) OVER in_order - event_time AS pause
    FROM rate_events
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, event_id)
),
counted AS (
    SELECT item_id, next_item_id, count(*) AS n
    FROM steps
    WHERE item_id <> next_item_id AND pause <= INTERVAL 30 MINUTES
    GROUP BY ALL
)
SELECT
    item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY n DESC, next_item_id)::INT AS rank,
    next_item_id,
    n,
    n / sum(n) OVER (PARTITION BY item_id) AS share
FROM counted
QUALIFY rank <= 10
