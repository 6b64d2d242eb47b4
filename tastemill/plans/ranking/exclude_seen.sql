SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank, item_id, score
FROM valid_candidates ANTI JOIN clean_ratings USING (user_id, item_id)
QUALIFY rank <= 10
