WITH everyone AS (
    SELECT count(DISTINCT user_id) AS n_all, greatest(5, n_all / 2000) AS support FROM likes
),
singles AS (
    SELECT item_id, count(*) AS n FROM likes GROUP BY ALL
),
liked_pairs AS (
    SELECT user_id, a.item_id AS x, b.item_id AS y, count(*) OVER (PARTITION BY a.item_id, b.item_id) AS n
    FROM likes a JOIN likes b USING (user_id)
    WHERE a.item_id <> b.item_id
    QUALIFY n >= (SELECT support FROM everyone)
),
rules AS (
    SELECT DISTINCT x::VARCHAR AS antecedent, y AS item_id, p.n AS n_users, singles.n AS n_antecedent
    FROM liked_pairs p JOIN singles ON item_id = x
    UNION ALL
    SELECT x || ',' || y, item_id, count(*), n
    FROM liked_pairs JOIN likes USING (user_id)
    WHERE x < y AND item_id NOT IN (x, y)
    GROUP BY ALL
)
SELECT antecedent, item_id, n_users, n_users / n_antecedent AS confidence, confidence / (n / n_all) AS lift
FROM rules JOIN singles USING (item_id), everyone
WHERE n_users >= support AND 5 * n_users >= n_antecedent
