WITH train AS (
    SELECT user_id, item_id AS other_id, rating AS known FROM labelled_ratings WHERE split = 'train'
),
differences AS (
    SELECT a.other_id AS item_id, b.other_id, count(*) AS n, avg(a.known - b.known) AS difference
    FROM train a JOIN train b USING (user_id)
    GROUP BY ALL
)
SELECT
    user_id,
    item_id,
    rating,
    sum(n * (known + difference)) / sum(n) AS prediction,
    coalesce(sum(n), 0)::BIGINT AS support
FROM labelled_ratings LEFT JOIN train USING (user_id) LEFT JOIN differences USING (item_id, other_id)
WHERE split = 'test'
GROUP BY ALL
