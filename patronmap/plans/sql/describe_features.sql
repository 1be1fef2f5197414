WITH cells AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (customer_id))::DOUBLE FROM customer_features_strict)
    ON COLUMNS(*) INTO NAME feature VALUE x
), wanted AS (
    SELECT unnest([
        'gross_revenue', 'recency_days', 'frequency', 'avg_ticket', 'customer_lifetime_days', 'revenue_velocity',
        'total_items', 'items_velocity', 'basket_size', 'unique_products', 'product_loyalty', 'avg_recency_days',
        'return_value', 'return_orders', 'return_rate', 'return_value_ratio', 'net_revenue'
    ]) AS feature
)
SELECT
    feature, count(x) AS customers, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max,
    CASE WHEN count(x) >= 3 THEN if(min(x) = max(x), 0, skewness(x)) END AS skew
FROM wanted LEFT JOIN cells USING (feature)
GROUP BY feature
