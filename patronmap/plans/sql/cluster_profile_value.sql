SELECT
    cluster,
    count(*) AS customer_count,
    sum(gross_revenue) AS total_gross_revenue,
    median(avg_ticket) AS avg_ticket,
    avg(recency_days) AS avg_recency_days,
    avg(frequency) AS avg_frequency,
    avg(unique_products) AS avg_unique_products,
    avg(return_rate) AS return_rate,
    avg(revenue_velocity) AS revenue_velocity,
    100 * count(*) / sum(count(*)) OVER () AS perc_customers,
    avg(gross_revenue) AS revenue_per_customer,
    100 * sum(gross_revenue) / sum(sum(gross_revenue)) OVER () AS perc_revenue
FROM labelled_customers
GROUP BY cluster
