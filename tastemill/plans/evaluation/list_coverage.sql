WITH exposures AS (
    SELECT item_id, count(user_id) AS n FROM item_catalog LEFT JOIN lists USING (item_id) WHERE available GROUP BY ALL
),
popularity AS (
    SELECT item_id, count(*) AS n FROM clean_ratings GROUP BY ALL
)
SELECT
    (SELECT count(DISTINCT user_id) FROM lists) AS n_lists,
    (SELECT count(*) FROM exposures) AS n_available,
    (SELECT avg((n > 0)::DOUBLE) FROM exposures) AS coverage,
    (SELECT avg(abs(a.n - b.n)) / nullif(2 * avg(a.n), 0) FROM exposures a, exposures b) AS gini,
    (SELECT avg((n IS NULL)::DOUBLE) FROM lists LEFT JOIN exposures USING (item_id)) AS unavailable_share,
    (SELECT avg(coalesce(n, 0)) FROM lists LEFT JOIN popularity USING (item_id)) AS mean_popularity
