-- The silhouette of every point under every map model, by comparing all pairs.
WITH placed AS (
    SELECT model_name, customer_id, cluster, embedding_x AS x, embedding_y AS y
    FROM assign_points JOIN customer_points USING (customer_id)
), reaches AS (
    SELECT
        model_name, a.customer_id, a.cluster, b.cluster AS towards,
        avg(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)))
            FILTER (a.customer_id <> b.customer_id) AS distance
    FROM placed a JOIN placed b USING (model_name) GROUP BY ALL
)
SELECT
    model_name, customer_id, cluster,
    min(distance) FILTER (towards = cluster) AS own_distance,
    min(distance) FILTER (towards <> cluster) AS other_distance,
    CASE WHEN other_distance IS NOT NULL
         THEN coalesce((other_distance - own_distance) / nullif(greatest(own_distance, other_distance), 0), 0)
    END AS silhouette
FROM reaches
GROUP BY model_name, customer_id, cluster
