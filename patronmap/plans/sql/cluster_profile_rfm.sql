SELECT
    cluster, customer_count, total_gross_revenue, avg_gross_revenue, avg_recency_days, avg_frequency, perc_revenue,
    (row_number() OVER (ORDER BY total_gross_revenue DESC, cluster) - 1)::INT AS position
FROM baseline_profiles
WHERE scope = 'rfm'
