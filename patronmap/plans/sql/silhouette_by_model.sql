WITH scored AS (
    SELECT
        model_name, len(centroids)::INT AS k, count(DISTINCT cluster)::INT AS clusters_used,
        avg(silhouette) AS silhouette
    FROM saved_models LEFT JOIN point_silhouettes USING (model_name)
    WHERE features = ['embedding_x', 'embedding_y'] GROUP BY 1, 2
)
SELECT
    *,
    silhouette IS NOT NULL AND row_number() OVER (ORDER BY round(silhouette, 9) DESC, k, model_name) = 1 AS is_best
FROM scored
