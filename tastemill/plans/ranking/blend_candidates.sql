WITH placed AS (
    SELECT
        user_id,
        item_id,
        row_number() OVER (PARTITION BY user_id, origin ORDER BY round(max(score), 6) DESC, item_id) AS place
    FROM candidates
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND origin IS NOT NULL AND isfinite(score)
    GROUP BY user_id, origin, item_id
),
blended AS (
    SELECT
        user_id,
        item_id,
        round(sum(1 / (60 + place)), 9) AS score,
        count(*)::INT AS n_origins FROM placed GROUP BY ALL
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank,
    item_id,
    score,
    n_origins
FROM blended
QUALIFY rank <= 10
