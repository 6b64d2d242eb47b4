WITH arrived AS (
    SELECT * FROM rate_events WHERE arrived_at < TIMESTAMP '2025-03-29'
),
scored AS (
    SELECT user_id, item_id, round(list_dot_product(u, v), 6) AS score
    FROM user_vectors, item_vectors
    WHERE user_id IN (SELECT user_id FROM arrived WHERE arrived_at >= TIMESTAMP '2025-03-28')
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank, item_id, score
FROM scored ANTI JOIN clean_ratings USING (user_id, item_id) ANTI JOIN arrived USING (user_id, item_id)
QUALIFY rank <= 10
