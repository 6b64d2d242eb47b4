WITH rated AS (
    SELECT * FROM pair_states WHERE kind = 'rate'
),
recent AS (
    SELECT user_id, v FROM rated JOIN item_vectors USING (item_id) WHERE rating >= 4
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC) <= 5
),
profiles AS (
    SELECT user_id, list(mean ORDER BY dim) AS u
    FROM (SELECT user_id, dim, avg(v[dim]) AS mean FROM recent, range(1, 13) dims(dim) GROUP BY ALL)
    GROUP BY user_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank, item_id, score
FROM (SELECT user_id, item_id, round(list_dot_product(u, v), 6) AS score FROM profiles, item_vectors)
ANTI JOIN rated USING (user_id, item_id)
QUALIFY rank <= 10
