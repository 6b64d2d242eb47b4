WITH active AS (
    SELECT user_id, item_id, count(*) OVER (PARTITION BY user_id) AS n FROM clean_ratings QUALIFY n >= 20
)
SELECT a.user_id, b.user_id AS other_user_id, count(*) AS n_shared, n_shared / (a.n + b.n - n_shared) AS jaccard
FROM active a JOIN active b ON a.item_id = b.item_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n
HAVING jaccard >= 0.8
