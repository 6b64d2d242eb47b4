SELECT o_custkey AS user_id, l_partkey AS item_id, ceil(max(l_quantity) / 10) AS rating
FROM orders JOIN lineitem ON o_orderkey = l_orderkey
WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND isfinite(l_quantity)
GROUP BY ALL
