WITH centred AS (
    SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS x FROM clean_ratings
),
scored AS (
    SELECT
        a.item_id,
        b.item_id AS neighbor_id,
        count(*) AS n_shared,
        round(sum(a.x * b.x) / sqrt(sum(a.x * a.x) * sum(b.x * b.x)) * n_shared / (n_shared + 10), 6) AS score
    FROM centred a JOIN centred b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id
    HAVING n_shared >= 3 AND max(abs(a.x)) > 1e-9 AND max(abs(b.x)) > 1e-9
)
SELECT item_id, row_number() OVER best::INT AS rank, neighbor_id, n_shared, score
FROM scored
WHERE score > 0
WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, neighbor_id)
QUALIFY rank <= 20
