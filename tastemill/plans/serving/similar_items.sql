SELECT
    item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY score DESC, neighbor_id)::INT AS rank,
    neighbor_id,
    score
FROM (
    SELECT a.item_id, b.item_id AS neighbor_id, round(list_dot_product(a.v, b.v), 6) AS score
    FROM item_directions a JOIN item_directions b ON a.item_id <> b.item_id
)
QUALIFY rank <= 10
