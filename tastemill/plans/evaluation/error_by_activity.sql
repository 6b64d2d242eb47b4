WITH errors AS (
    SELECT
        list_dot_product(u, v) - rating AS error,
        (SELECT count(*) FROM clean_ratings r WHERE r.user_id = e.user_id) AS n_user,
        (SELECT count(*) FROM clean_ratings r WHERE r.item_id = e.item_id) AS n_item
    FROM rate_events e LEFT JOIN user_vectors USING (user_id) LEFT JOIN item_vectors USING (item_id)
)
SELECT
    CASE WHEN n_user = 0 THEN 'none' WHEN n_user < 10 THEN 'few'
        WHEN n_user < 100 THEN 'some' ELSE 'many' END AS user_band,
    CASE WHEN n_item = 0 THEN 'none' WHEN n_item < 10 THEN 'few'
        WHEN n_item < 100 THEN 'some' ELSE 'many' END AS item_band,
    count(*) AS n_events,
    count(error) AS n_scored,
    sqrt(avg(error ** 2)) AS rmse,
    avg(error) AS mean_error
FROM errors
GROUP BY ALL
