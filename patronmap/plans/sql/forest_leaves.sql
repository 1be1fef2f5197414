WITH RECURSIVE cells AS (
    UNPIVOT (SELECT * FROM customer_features_strict) ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME feature VALUE x
), tree_nodes AS (
    SELECT tree_id, (generate_subscripts(nodes, 1) - 1)::INT AS node, unnest(nodes, recursive := true) FROM saved_trees
), walk AS (
    SELECT customer_id, tree_id, 0 AS node FROM customer_features_strict, saved_trees
    UNION ALL
    SELECT customer_id, tree_id, if(x <= threshold, left_node, right_node)
    FROM walk JOIN tree_nodes USING (tree_id, node) JOIN cells USING (customer_id, feature)
)
SELECT customer_id, tree_id, node AS leaf FROM walk JOIN tree_nodes USING (tree_id, node) WHERE feature IS NULL
