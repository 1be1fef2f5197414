WITH cells AS (
    UNPIVOT (SELECT * FROM segmented_customers)
    ON COLUMNS(* EXCLUDE (segment, is_champion)) INTO NAME feature VALUE x
), wanted AS (
    SELECT unnest([
        'gross_revenue', 'frequency', 'avg_ticket', 'recency_days', 'unique_products', 'revenue_velocity',
        'return_rate'
    ]) AS feature
)
SELECT
    feature,
    avg(x) FILTER (is_champion) AS champion_mean,
    avg(x) FILTER (NOT is_champion) AS others_mean,
    if(feature = 'recency_days', others_mean / greatest(champion_mean, 1), champion_mean / nullif(others_mean, 0))
        AS ratio
FROM wanted LEFT JOIN cells USING (feature)
GROUP BY feature
