WITH popularity AS (
    SELECT item_id, count(*)::DOUBLE AS n FROM clean_ratings GROUP BY ALL
),
scored AS (
    SELECT user_id, item_id, round(list_dot_product(u, v), 6) AS score, 'model' AS basis FROM user_vectors, item_vectors
    UNION ALL
    SELECT user_id, item_id, n, 'popular' FROM (FROM accounts ANTI JOIN user_vectors USING (user_id)), popularity
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank,
    item_id,
    score,
    basis
FROM scored ANTI JOIN clean_ratings USING (user_id, item_id)
WHERE user_id IN (SELECT user_id FROM accounts WHERE closed_at IS NULL)
    AND item_id IN (SELECT item_id FROM item_catalog WHERE available)
QUALIFY rank <= 10
