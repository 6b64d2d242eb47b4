SELECT
    user_id,
    CASE
        WHEN store_value IS NULL THEN 'missing'
        WHEN is_open IS NULL THEN 'orphan'
        WHEN store_value = '' THEN 'empty'
        WHEN coalesce(n_sound, 0) < len(string_split(store_value, ',')) THEN 'broken'
        WHEN n_offered < n_sound THEN 'stale'
        ELSE 'ok'
    END AS status,
    coalesce(n_sound, 0)::INT AS n_items,
    coalesce(n_offered, 0)::INT AS n_available
FROM user_keys
FULL JOIN (SELECT user_id, true AS is_open FROM accounts WHERE closed_at IS NULL) USING (user_id)
LEFT JOIN (
    SELECT user_id, count(DISTINCT item_id) AS n_sound, count(DISTINCT item_id) FILTER (available) AS n_offered
    FROM sound_entries LEFT JOIN item_catalog USING (item_id)
    GROUP BY user_id
) USING (user_id)
