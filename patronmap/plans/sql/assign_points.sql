WITH centres AS (
    SELECT *, unnest(centroids) AS centre, (generate_subscripts(centroids, 1) - 1)::INT AS cluster
    FROM saved_models WHERE features = ['embedding_x', 'embedding_y']
)
SELECT
    model_name, customer_id, cluster,
    list_distance([(embedding_x - shifts[1]) / scales[1], (embedding_y - shifts[2]) / scales[2]], centre) AS distance
FROM centres, customer_points
WHERE isfinite(embedding_x) AND isfinite(embedding_y)
QUALIFY row_number() OVER (PARTITION BY model_name, customer_id ORDER BY distance, cluster) = 1
