SELECT user_id, item_id, list_dot_product(u, v) AS prediction
FROM (SELECT DISTINCT user_id, item_id FROM candidates WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
LEFT JOIN user_vectors USING (user_id)
LEFT JOIN item_vectors USING (item_id)
