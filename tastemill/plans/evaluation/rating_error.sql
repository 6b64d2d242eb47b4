SELECT
    count(error) AS n_scored,
    count(*) - count(error) AS n_unscored,
    sqrt(avg(error ** 2)) AS rmse,
    avg(abs(error)) AS mae
FROM (
    SELECT list_dot_product(u, v) - rating AS error
    FROM clean_ratings LEFT JOIN user_vectors USING (user_id) LEFT JOIN item_vectors USING (item_id)
)
