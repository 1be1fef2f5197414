SELECT
    customer_id, is_champion,
    revenue_velocity * 30 AS expected_revenue_30d,
    exp(-recency_days / 30) AS recency_weight,
    expected_revenue_30d * recency_weight AS expected_revenue_30d_adj
FROM segmented_customers
