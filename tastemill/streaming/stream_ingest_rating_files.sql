SELECT user_id, item_id, max(rating) AS rating, count(line_id) AS n_lines
FROM (
    SELECT user_id, item_id, rating, line_id FROM parsed_lines WHERE reason IS NULL
    UNION ALL
    SELECT *, NULL FROM clean_ratings
)
GROUP BY user_id, item_id
