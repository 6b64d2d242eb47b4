SELECT
    day,
    count(error) AS n_scored,
    count(*) - count(error) AS n_unscored,
    sqrt(avg(error ** 2)) AS rmse,
    avg(abs(error)) AS mae
FROM (
    SELECT event_time::DATE AS day, list_dot_product(u, v) - rating AS error
    FROM rate_events LEFT JOIN user_vectors USING (user_id) LEFT JOIN item_vectors USING (item_id)
)
GROUP BY day
