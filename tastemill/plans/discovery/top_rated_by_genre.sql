WITH scored AS (
    SELECT
        item_id,
        count(*) AS n_ratings,
        round((sum(rating) + 20 * (SELECT avg(rating) FROM clean_ratings)) / (count(*) + 20), 6) AS score
    FROM clean_ratings
    GROUP BY item_id
)
SELECT
    genre,
    row_number() OVER (PARTITION BY genre ORDER BY score DESC, item_id)::INT AS rank,
    item_id,
    n_ratings,
    score
FROM scored JOIN item_genres USING (item_id)
WHERE available
QUALIFY rank <= 20
