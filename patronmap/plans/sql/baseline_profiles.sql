-- The rounded profile of each baseline model's clusters, with each metric normalised (n_) across them.
WITH profile AS (
    SELECT
        scope, cluster, count(*) AS customer_count,
        round_even(fsum(gross_revenue) * 100, 0) / 100 AS total_gross_revenue,
        round_even(avg(gross_revenue) * 100, 0) / 100 AS avg_gross_revenue,
        round_even(avg(recency_days) * 100, 0) / 100 AS avg_recency_days,
        round_even(avg(frequency) * 100, 0) / 100 AS avg_frequency,
        round_even(avg(avg_ticket) * 100, 0) / 100 AS avg_ticket,
        round_even(avg(return_rate) * 100, 0) / 100 AS avg_return_rate,
        100 * sum(gross_revenue) / nullif(sum(sum(gross_revenue)) OVER (PARTITION BY scope), 0) AS share
    FROM nearest_clusters WHERE scope LIKE 'rfm%' GROUP BY scope, cluster
)
SELECT
    *,
    round_even(share * 100, 0) / 100 AS perc_revenue,
    (customer_count - min(customer_count) OVER model)
        / nullif(max(customer_count) OVER model - min(customer_count) OVER model, 0) AS n_size,
    (avg_gross_revenue - min(avg_gross_revenue) OVER model)
        / nullif(max(avg_gross_revenue) OVER model - min(avg_gross_revenue) OVER model, 0) AS n_revenue,
    (avg_frequency - min(avg_frequency) OVER model)
        / nullif(max(avg_frequency) OVER model - min(avg_frequency) OVER model, 0) AS n_frequency,
    (avg_recency_days - min(avg_recency_days) OVER model)
        / nullif(max(avg_recency_days) OVER model - min(avg_recency_days) OVER model, 0) AS n_recency,
    (avg_return_rate - min(avg_return_rate) OVER model)
        / nullif(max(avg_return_rate) OVER model - min(avg_return_rate) OVER model, 0) AS n_returns
FROM profile
WINDOW model AS (PARTITION BY scope)
