WITH nearest AS (
    SELECT user_id, lists.item_id, likes.item_id AS because_item_id, round(list_dot_product(a.v, b.v), 6) AS similarity
    FROM lists
    JOIN likes USING (user_id)
    JOIN item_directions a ON a.item_id = lists.item_id
    JOIN item_directions b ON b.item_id = likes.item_id
    WHERE lists.item_id <> likes.item_id
    QUALIFY row_number() OVER (PARTITION BY user_id, lists.item_id ORDER BY similarity DESC, because_item_id) = 1
)
SELECT user_id, item_id, because_item_id, similarity FROM lists LEFT JOIN nearest USING (user_id, item_id)
