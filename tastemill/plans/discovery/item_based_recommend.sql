WITH fans AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM likes
),
neighbors AS (
    SELECT a.item_id AS liked_id, b.item_id, round(count(*) / sqrt(a.n * b.n), 6) AS similarity
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.n, b.n
    QUALIFY row_number() OVER (PARTITION BY a.item_id ORDER BY similarity DESC, b.item_id) <= 20
),
scored AS (
    SELECT user_id, neighbors.item_id, round(sum(similarity), 6) AS score
    FROM likes JOIN neighbors ON likes.item_id = liked_id
    GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank, item_id, score
FROM scored ANTI JOIN clean_ratings USING (user_id, item_id)
QUALIFY rank <= 10
