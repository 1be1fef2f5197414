WITH sharing AS (
    SELECT a.customer_id, b.customer_id AS neighbour_id, count(*) AS shared
    FROM forest_leaves a JOIN forest_leaves b USING (tree_id, leaf) GROUP BY ALL
), pairs AS (
    SELECT a.customer_id, b.customer_id AS neighbour_id
    FROM customer_features_strict a JOIN customer_features_strict b ON a.customer_id <> b.customer_id
)
SELECT
    customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY coalesce(shared, 0) DESC, neighbour_id) - 1)::INT AS position,
    neighbour_id,
    coalesce(shared, 0)::INT AS shared_leaves,
    sqrt(2 * ((SELECT count(*) FROM saved_trees) - coalesce(shared, 0))) AS distance
FROM pairs LEFT JOIN sharing USING (customer_id, neighbour_id)
QUALIFY position < 15
