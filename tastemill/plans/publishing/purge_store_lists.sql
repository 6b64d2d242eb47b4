WITH firsts AS (
    SELECT * FROM sound_entries QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY position) = 1
),
kept AS (
    SELECT user_id, string_agg(entry, ',' ORDER BY position) AS value
    FROM firsts ANTI JOIN clean_ratings USING (user_id, item_id)
    WHERE item_id IN (SELECT item_id FROM item_catalog WHERE available)
    GROUP BY user_id
)
SELECT store_key AS key, if(value IS NULL, 'delete', 'update') AS change, value
FROM user_keys LEFT JOIN kept USING (user_id)
WHERE value IS DISTINCT FROM store_value
