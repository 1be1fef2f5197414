SELECT
    coalesce(earlier.cluster, -1) AS cluster_before,
    coalesce(later.cluster, -1) AS cluster_after,
    count(*) AS customer_count,
    coalesce(sum(earlier.gross_revenue), 0) AS revenue_before,
    coalesce(sum(later.gross_revenue), 0) AS revenue_after
FROM (SELECT * FROM nearest_clusters WHERE scope = 'year') earlier
FULL JOIN (SELECT * FROM nearest_clusters WHERE scope = 'year and feed') later USING (customer_id)
GROUP BY 1, 2
