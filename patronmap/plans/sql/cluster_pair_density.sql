WITH cells AS (
    SELECT
        customer_id, cluster, unnest([1, 2, 3, 4]) AS place,
        unnest(['gross_revenue', 'recency_days', 'frequency', 'avg_ticket']) AS feature,
        unnest([gross_revenue, recency_days, frequency, avg_ticket]) AS x
    FROM nearest_clusters WHERE scope = 'rfm_ticket'
), binned AS (
    SELECT *, least(coalesce(floor(20 * (x - min(x) OVER f) / nullif(max(x) OVER f - min(x) OVER f, 0)), 0), 19) AS bin
    FROM cells WINDOW f AS (PARTITION BY feature)
)
SELECT
    a.feature AS feature_x, b.feature AS feature_y, a.cluster, a.bin::INT AS bin_x, b.bin::INT AS bin_y,
    count(*) AS customer_count
FROM binned a JOIN binned b ON a.customer_id = b.customer_id AND a.place < b.place
GROUP BY ALL
