WITH holders AS (
    SELECT user_id, item_id, count(DISTINCT file_name) AS n_files FROM parsed_lines WHERE reason IS NULL GROUP BY ALL
)
SELECT
    file_name,
    count(*) AS n_lines,
    count(*) FILTER (reason = 'blank') AS n_blank,
    count(*) FILTER (reason IS NULL) AS n_valid,
    count(*) FILTER (reason = 'field_count') AS n_field_count,
    count(*) FILTER (reason = 'bad_id') AS n_bad_id,
    count(*) FILTER (reason = 'bad_rating') AS n_bad_rating,
    count(DISTINCT (user_id, item_id)) FILTER (reason IS NULL) AS n_pairs,
    count(DISTINCT (user_id, item_id)) FILTER (reason IS NULL AND n_files > 1) AS n_pairs_elsewhere
FROM parsed_lines LEFT JOIN holders USING (user_id, item_id)
GROUP BY file_name
