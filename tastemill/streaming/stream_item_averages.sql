SELECT item_id, count(*) AS n_ratings, count(*) FILTER (rating >= 4) AS n_likes, avg(rating) AS mean_rating
FROM pair_states
WHERE kind = 'rate'
GROUP BY item_id
