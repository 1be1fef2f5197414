WITH scored AS (
    SELECT
        cluster, customer_count, avg_gross_revenue, avg_recency_days, avg_frequency,
        coalesce(0.5 * n_revenue, 0) + coalesce(0.25 * n_frequency, 0) + coalesce(0.25 * (1 - n_recency), 0)
            - coalesce(0.2 * n_size, 0) AS score
    FROM baseline_profiles WHERE scope = 'rfm_ticket'
)
SELECT
    *,
    (row_number() OVER (ORDER BY round(score, 9) DESC, cluster) - 1)::INT AS position,
    ['top', 'strong', 'possible'][position + 1] AS candidate
FROM scored
