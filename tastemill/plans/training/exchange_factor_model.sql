SELECT side, id, (row_number() OVER (PARTITION BY side ORDER BY id) - 1)::INT AS exported_id, features
FROM (
    SELECT 'user' AS side, user_id AS id, u::FLOAT[] AS features FROM user_vectors
    UNION ALL
    SELECT 'item', item_id, v::FLOAT[] FROM item_vectors
)
