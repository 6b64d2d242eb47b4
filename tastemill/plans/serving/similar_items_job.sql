WITH nearest AS (
    SELECT a.item_id, b.item_id AS neighbor_id, round(list_dot_product(a.v, b.v), 6) + 0.0 AS score
    FROM item_directions a JOIN item_directions b ON a.item_id <> b.item_id
    QUALIFY row_number() OVER (PARTITION BY a.item_id ORDER BY score DESC, neighbor_id) <= 10
)
SELECT
    'item:' || item_id AS key,
    string_agg(printf('%d:%.6f', neighbor_id, score), ',' ORDER BY score DESC, neighbor_id) AS value
FROM nearest
GROUP BY item_id
