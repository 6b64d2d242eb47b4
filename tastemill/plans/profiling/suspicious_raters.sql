WITH compared AS (
    SELECT *, (sum(rating) OVER item - rating) / nullif(count(*) OVER item - 1, 0) AS mean_of_others
    FROM clean_ratings
    WINDOW item AS (PARTITION BY item_id)
)
SELECT
    user_id,
    count(*) AS n_ratings,
    avg((rating IN (1, 5))::DOUBLE) AS extreme_share,
    round(avg(abs(rating - mean_of_others)), 6) AS deviation,
    coalesce(deviation >= 1.2, false) AS flagged
FROM compared
GROUP BY user_id
HAVING n_ratings >= 20
