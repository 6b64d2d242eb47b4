WITH owners AS (
    SELECT 'ratings' AS table_name, user_id FROM ratings
    UNION ALL SELECT 'rating_lines', try_cast(regexp_extract(raw_line, '[0-9]+') AS BIGINT) FROM rating_lines
    UNION ALL SELECT 'rating_events', user_id FROM rating_events
    UNION ALL SELECT 'user_factors', user_id FROM user_factors
    UNION ALL SELECT 'candidates', user_id FROM candidates
    UNION ALL SELECT 'impressions', user_id FROM impressions
    UNION ALL SELECT 'store_entries', try_cast(regexp_extract(store_key, '[0-9]+') AS BIGINT) FROM store_entries
),
names AS (
    SELECT unnest([
        'ratings', 'rating_lines', 'rating_events', 'user_factors', 'candidates', 'impressions', 'store_entries'
    ]) AS table_name
)
SELECT
    names.table_name,
    count(owners.table_name) AS n_before,
    count(closed_at) AS n_removed,
    n_before - n_removed AS n_after
FROM names LEFT JOIN owners USING (table_name) LEFT JOIN accounts USING (user_id)
GROUP BY names.table_name
