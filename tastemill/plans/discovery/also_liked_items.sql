WITH fans AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM likes
),
scored AS (
    SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS n_shared, n_shared / (a.n + b.n - n_shared) AS score
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.n, b.n
    HAVING n_shared >= 2
)
SELECT item_id, row_number() OVER best::INT AS rank, neighbor_id, n_shared, score
FROM scored
WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, neighbor_id)
QUALIFY rank <= 10
