WITH earlier AS (
    SELECT item_id, count(*) AS n, avg(rating) AS mean, var_samp(rating) AS variance FROM clean_ratings GROUP BY ALL
),
later AS (
    SELECT item_id, count(*) AS n, avg(rating) AS mean, var_samp(rating) AS variance FROM rate_events GROUP BY ALL
)
SELECT
    item_id, a.n AS n_before, a.mean AS mean_before, b.n AS n_after, b.mean AS mean_after,
    round((b.mean - a.mean) / nullif(sqrt(a.variance / a.n + b.variance / b.n), 0), 6) AS t
FROM earlier a JOIN later b USING (item_id)
WHERE a.n >= 10 AND b.n >= 10
