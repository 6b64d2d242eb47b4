WITH relevant AS (
    SELECT DISTINCT user_id, item_id
    FROM rating_events
    WHERE kind = 'rate' AND rating BETWEEN 4 AND 5 AND item_id IS NOT NULL
),
judged AS (
    SELECT user_id, count(*) AS n_relevant, least(count(*), 10) AS possible
    FROM relevant SEMI JOIN lists USING (user_id)
    GROUP BY user_id
),
hits AS (
    SELECT user_id, rank, row_number() OVER (PARTITION BY user_id ORDER BY rank) AS n_so_far
    FROM lists SEMI JOIN relevant USING (user_id, item_id)
),
per_user AS (
    SELECT
        count(rank) / 10 AS "precision",
        count(rank) / n_relevant AS recall,
        coalesce(sum(n_so_far / rank), 0) / possible AS "map",
        coalesce(sum(1 / log2(rank + 1)), 0) / list_sum([1 / log2(r + 2) FOR r IN range(possible)]) AS ndcg
    FROM judged LEFT JOIN hits USING (user_id)
    GROUP BY user_id, n_relevant, possible
)
SELECT
    count(*) AS n_users,
    avg("precision") AS "precision",
    avg(recall) AS recall,
    avg("map") AS "map",
    avg(ndcg) AS ndcg
FROM per_user
