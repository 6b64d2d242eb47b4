WITH stored AS (
    SELECT 'user' AS side, user_id AS id, u AS v FROM user_factors LEFT JOIN user_vectors USING (user_id)
    UNION ALL SELECT 'item', item_id, v FROM item_factors LEFT JOIN item_vectors USING (item_id)
),
measured AS (
    SELECT *, sqrt(list_sum([x * x FOR x IN v])) AS norm, count(*) OVER (PARTITION BY side, v) AS n_equal FROM stored
),
rated AS (
    SELECT 'user' AS side, user_id AS id, true AS is_rated FROM clean_ratings
    UNION SELECT 'item', item_id, true FROM clean_ratings
)
SELECT
    side,
    count(n_equal) AS n_rows,
    count(n_equal) - count(norm) AS n_broken,
    count(*) FILTER (norm = 0) AS n_zero,
    count(norm) FILTER (n_equal > 1) AS n_shared,
    count(norm) FILTER (is_rated IS NULL) AS n_unrated,
    count(is_rated) FILTER (norm IS NULL) AS n_uncovered,
    avg(norm) AS mean_norm,
    max(norm) AS max_norm
FROM measured FULL JOIN rated USING (side, id) RIGHT JOIN (VALUES ('user'), ('item')) sides(side) USING (side)
GROUP BY ALL
