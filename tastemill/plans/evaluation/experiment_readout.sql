WITH labelled AS (
    SELECT user_id, arm, EXISTS (
        SELECT 1 FROM rate_events e
        WHERE e.user_id = i.user_id AND e.item_id = i.item_id AND rating >= 4
            AND event_time >= served_at AND event_time < served_at + INTERVAL 24 HOURS
    ) AS converted
    FROM (SELECT DISTINCT * FROM impressions) i
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND arm IS NOT NULL
),
users AS (
    SELECT min(arm) AS arm, count(*) AS n, count(*) FILTER (converted) AS wins
    FROM labelled
    GROUP BY user_id
    HAVING count(DISTINCT labelled.arm) = 1
),
arms AS (
    SELECT
        arm,
        count(*) AS n_users,
        sum(n)::BIGINT AS n_impressions,
        sum(wins)::BIGINT AS n_converted,
        avg(wins / n) AS mean_rate,
        stddev_samp(wins / n) / sqrt(count(*)) AS std_error
    FROM users
    GROUP BY arm
)
SELECT *, mean_rate / (SELECT nullif(mean_rate, 0) FROM arms WHERE arm = 'control') AS lift FROM arms
