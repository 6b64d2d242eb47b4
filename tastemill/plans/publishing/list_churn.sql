WITH stored AS (
    SELECT user_id, list(DISTINCT item_id) AS items, arg_min(item_id, position) AS top FROM sound_entries GROUP BY ALL
),
fresh AS (
    SELECT user_id, list(item_id) AS items, arg_min(item_id, rank) AS top FROM lists GROUP BY ALL
)
SELECT
    user_id,
    len(stored.items)::INT AS n_old,
    len(fresh.items)::INT AS n_new,
    len(list_intersect(stored.items, fresh.items))::INT AS n_kept,
    n_kept / (n_old + n_new - n_kept) AS jaccard,
    stored.top = fresh.top AS same_top
FROM stored JOIN fresh USING (user_id)
