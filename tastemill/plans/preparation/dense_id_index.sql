WITH ids AS (
    SELECT side, id, bool_and(is_new) AS is_new
    FROM (
        SELECT 'user' AS side, user_id AS id, false AS is_new FROM user_factors
        UNION ALL SELECT 'item', item_id, false FROM item_factors
        UNION ALL SELECT 'user', user_id, true FROM clean_ratings
        UNION ALL SELECT 'item', item_id, true FROM clean_ratings
    )
    GROUP BY side, id
)
SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY is_new, id) - 1 AS dense_id, is_new FROM ids
