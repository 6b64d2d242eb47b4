SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS rank, user_id, score
FROM (SELECT user_id, item_id, round(list_dot_product(u, v), 6) AS score FROM user_vectors, item_vectors)
QUALIFY rank <= 10
