SELECT
    date_trunc('hour', event_time) AS window_start,
    item_id,
    count(*) AS n_events,
    count(DISTINCT user_id) AS n_users,
    avg(rating) AS mean_rating
FROM rate_events
WHERE arrived_at <= event_time + INTERVAL 24 HOURS
GROUP BY ALL
