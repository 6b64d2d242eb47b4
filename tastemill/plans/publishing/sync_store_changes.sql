SELECT
    coalesce(key, store_key) AS key,
    CASE WHEN store_key IS NULL THEN 'insert' WHEN value IS NULL THEN 'delete' ELSE 'update' END AS change,
    value
FROM list_values FULL JOIN user_keys ON key = store_key
WHERE value IS DISTINCT FROM store_value
