SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank, item_id, score
FROM (SELECT user_id, item_id, round(list_dot_product(u, v), 6) AS score FROM user_vectors, item_vectors)
QUALIFY rank <= 10
