WITH numbered AS (
    SELECT customer_id, (dense_rank() OVER (ORDER BY tree_id, leaf) - 1)::INT AS number FROM forest_leaves
)
SELECT customer_id, max(max(number)) OVER () + 1 AS vector_size, list(number ORDER BY number) AS indices
FROM numbered
GROUP BY customer_id
