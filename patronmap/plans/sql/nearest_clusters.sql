-- The cluster of each customer under the stored model that belongs to their feature table (scope).
WITH customers AS (
    SELECT if(scope = 'strict year', 'analysis', 'production') AS model_name, * EXCLUDE (qualifies)
    FROM scoped_features WHERE qualifies
    UNION ALL BY NAME SELECT 'rfm' AS model_name, 'rfm' AS scope, * FROM rfm_features
    UNION ALL BY NAME SELECT 'rfm_ticket' AS model_name, 'rfm_ticket' AS scope, * FROM rfm_ticket_features
    UNION ALL BY NAME SELECT 'rfm_returns' AS model_name, 'rfm_returns' AS scope, * FROM rfm_return_features
), cells AS (
    UNPIVOT customers ON COLUMNS(* EXCLUDE (model_name, scope, customer_id)) INTO NAME feature VALUE x
), coordinates AS (
    SELECT
        model_name, cluster, unnest(features) AS feature, unnest(shifts) AS shift, unnest(scales) AS scale,
        unnest(centroid) AS centre
    FROM (SELECT *, unnest(centroids) AS centroid, generate_subscripts(centroids, 1) - 1 AS cluster FROM saved_models)
), nearest AS (
    SELECT scope, customer_id, cluster::INT AS cluster
    FROM cells JOIN coordinates USING (model_name, feature)
    GROUP BY scope, customer_id, cluster
    QUALIFY 1 = row_number() OVER (
        PARTITION BY scope, customer_id ORDER BY sum(((x - shift) / scale - centre) ** 2), cluster
    )
)
SELECT * EXCLUDE (model_name) FROM customers JOIN nearest USING (scope, customer_id)
