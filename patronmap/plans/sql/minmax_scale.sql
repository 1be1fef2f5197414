SELECT
    customer_id,
    coalesce((gross_revenue - min(gross_revenue) OVER ())
        / nullif(max(gross_revenue) OVER () - min(gross_revenue) OVER (), 0), 0) AS gross_revenue,
    coalesce((recency_days - min(recency_days) OVER ())
        / nullif(max(recency_days) OVER () - min(recency_days) OVER (), 0), 0) AS recency_days,
    coalesce((frequency - min(frequency) OVER ())
        / nullif(max(frequency) OVER () - min(frequency) OVER (), 0), 0) AS frequency,
    coalesce((avg_ticket - min(avg_ticket) OVER ())
        / nullif(max(avg_ticket) OVER () - min(avg_ticket) OVER (), 0), 0) AS avg_ticket,
    coalesce((return_value - min(return_value) OVER ())
        / nullif(max(return_value) OVER () - min(return_value) OVER (), 0), 0) AS return_value,
    return_orders, return_rate, return_value_ratio
FROM rfm_return_features
