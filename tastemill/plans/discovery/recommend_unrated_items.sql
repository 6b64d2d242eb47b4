WITH tastes AS (
    SELECT user_id, genre, count(*) AS n, sqrt(sum(count(*) ** 2) OVER (PARTITION BY user_id)) AS user_norm
    FROM likes JOIN item_genres USING (item_id)
    GROUP BY user_id, genre
),
new_items AS (
    SELECT item_id, genre, sqrt(count(*) OVER (PARTITION BY item_id)) AS item_norm
    FROM item_genres ANTI JOIN clean_ratings USING (item_id)
    WHERE available
),
scored AS (
    SELECT user_id, item_id, round(sum(n) / (user_norm * item_norm), 6) AS score
    FROM tastes JOIN new_items USING (genre)
    GROUP BY user_id, item_id, user_norm, item_norm
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank, item_id, score
FROM scored
QUALIFY rank <= 5
