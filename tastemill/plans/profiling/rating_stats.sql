SELECT
    CASE WHEN user_id IS NOT NULL THEN 'user' WHEN item_id IS NOT NULL THEN 'item'
        WHEN stars IS NOT NULL THEN 'stars' ELSE 'all' END AS level,
    coalesce(user_id, item_id, stars, 0) AS group_id,
    count(*) AS n,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT item_id) AS n_items,
    avg(rating) AS mean,
    min(rating) AS min,
    max(rating) AS max
FROM (SELECT *, floor(rating)::BIGINT AS stars FROM clean_ratings)
GROUP BY GROUPING SETS ((), (user_id), (item_id), (stars))
