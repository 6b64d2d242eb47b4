WITH targets AS (
    SELECT user_id, item_id
    FROM rate_events SEMI JOIN item_vectors USING (item_id) ANTI JOIN clean_ratings USING (user_id, item_id)
    WHERE rating >= 4
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC) = 1
),
pools AS (
    SELECT
        user_id,
        item_id,
        row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS position,
        count(*) OVER (PARTITION BY user_id) AS n_pool
    FROM (
        SELECT user_id, item_id, round(list_dot_product(u, v), 6) AS score
        FROM (FROM user_vectors SEMI JOIN targets USING (user_id)), item_vectors
    ) ANTI JOIN clean_ratings USING (user_id, item_id)
)
SELECT *, (n_pool - position) / nullif(n_pool - 1, 0) AS auc FROM pools SEMI JOIN targets USING (user_id, item_id)
