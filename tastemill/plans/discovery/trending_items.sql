WITH daily AS (
    SELECT event_time::DATE AS day, item_id, count(DISTINCT user_id) AS n_users FROM rate_events GROUP BY ALL
),
scored AS (
    SELECT
        a.day,
        a.item_id,
        a.n_users,
        coalesce(sum(b.n_users), 0)::BIGINT AS n_before,
        7 * a.n_users / (n_before + 7) AS score
    FROM daily a LEFT JOIN daily b ON a.item_id = b.item_id AND b.day BETWEEN a.day - 7 AND a.day - 1
    WHERE a.n_users >= 2
    GROUP BY a.day, a.item_id, a.n_users
)
SELECT
    day,
    row_number() OVER (PARTITION BY day ORDER BY score DESC, item_id)::INT AS rank,
    item_id,
    n_users,
    n_before,
    score
FROM scored
QUALIFY rank <= 10
