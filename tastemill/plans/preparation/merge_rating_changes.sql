SELECT user_id, item_id, rating, event_time AS updated_at FROM pair_states WHERE kind = 'rate'
UNION ALL
SELECT user_id, item_id, rating, NULL FROM clean_ratings ANTI JOIN pair_states USING (user_id, item_id)
