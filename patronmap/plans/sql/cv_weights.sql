WITH variation AS (
    SELECT
        unnest(['avg_ticket', 'avg_frequency', 'avg_recency_days', 'avg_unique_products']) AS metric,
        unnest([
            stddev_samp(avg_ticket) / nullif(avg(avg_ticket), 0),
            stddev_samp(avg_frequency) / nullif(avg(avg_frequency), 0),
            stddev_samp(avg_recency_days) / nullif(avg(avg_recency_days), 0),
            stddev_samp(avg_unique_products) / nullif(avg(avg_unique_products), 0)
        ]) AS cv
    FROM cluster_profile_value
)
SELECT metric, cv, cv / nullif(sum(cv) OVER (), 0) AS weight FROM variation
