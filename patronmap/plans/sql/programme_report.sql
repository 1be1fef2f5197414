SELECT
    count(*) AS customers,
    count(*) FILTER (is_champion) AS champions,
    100 * champions / nullif(customers, 0) AS perc_customers,
    sum(gross_revenue) AS total_revenue,
    sum(gross_revenue) FILTER (is_champion) AS champion_revenue,
    100 * champion_revenue / total_revenue AS perc_revenue,
    avg(return_rate) FILTER (is_champion) AS avg_return_rate,
    median(basket_size) FILTER (is_champion) AS median_basket_size,
    sum(revenue_velocity * 30) FILTER (is_champion) AS expected_revenue_30d,
    sum(revenue_velocity * 30 * exp(-recency_days / 30)) FILTER (is_champion) AS expected_revenue_30d_adj
FROM segmented_customers
