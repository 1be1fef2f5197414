WITH spread AS (
    SELECT
        model_name, cluster, count(*) AS point_count, avg(embedding_x) AS mean_x, avg(embedding_y) AS mean_y,
        count(*) * (var_pop(embedding_x) + var_pop(embedding_y)) AS wss
    FROM assign_points JOIN customer_points USING (customer_id) GROUP BY model_name, cluster
)
SELECT *, sum(wss) OVER (PARTITION BY model_name) AS model_wss FROM spread
