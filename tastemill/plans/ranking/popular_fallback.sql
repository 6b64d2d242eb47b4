WITH chart AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, item_id)::INT AS rank, item_id, count(*)::DOUBLE AS score
    FROM clean_ratings
    GROUP BY item_id
    QUALIFY rank <= 10
)
SELECT user_id, chart.* FROM (FROM accounts ANTI JOIN valid_candidates USING (user_id)), chart
