SELECT user_id, item_id, max(rating) AS rating FROM parsed_lines WHERE reason IS NULL GROUP BY ALL
