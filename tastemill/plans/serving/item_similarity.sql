SELECT a.item_id, b.item_id AS neighbor_id, round(list_dot_product(a.v, b.v), 6) AS score
FROM item_directions a JOIN item_directions b ON a.item_id <> b.item_id
WHERE score >= 0.95
