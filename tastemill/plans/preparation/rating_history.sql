WITH turns AS (
    SELECT * FROM (SELECT *, if(kind = 'rate', rating, 0) AS state FROM valid_events)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id, item_id ORDER BY event_time, event_id)
)
SELECT
    event_id, user_id, item_id, rating,
    event_time AS valid_from,
    lead(event_time) OVER (PARTITION BY user_id, item_id ORDER BY event_time, event_id) AS valid_to
FROM turns
QUALIFY kind = 'rate' AND valid_to IS DISTINCT FROM valid_from
