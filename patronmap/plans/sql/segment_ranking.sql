WITH cells AS (
    UNPIVOT (SELECT * FROM cluster_profile_value)
    ON avg_ticket, avg_frequency, avg_recency_days, avg_unique_products INTO NAME metric VALUE x
), ranked AS (
    SELECT
        *,
        (rank() OVER (PARTITION BY metric ORDER BY x) + (count(*) OVER (PARTITION BY metric, x) - 1) / 2)
            / count(*) OVER (PARTITION BY metric) AS ascending,
        if(metric = 'avg_recency_days', 1 - ascending, ascending) AS merit
    FROM cells
), scored AS (
    SELECT
        cluster, customer_count,
        max(merit) FILTER (metric = 'avg_ticket') AS rank_avg_ticket,
        max(merit) FILTER (metric = 'avg_frequency') AS rank_avg_frequency,
        max(merit) FILTER (metric = 'avg_recency_days') AS rank_avg_recency_days,
        max(merit) FILTER (metric = 'avg_unique_products') AS rank_avg_unique_products,
        sum(merit * coalesce(weight, 0)) AS score
    FROM ranked JOIN cv_weights USING (metric) GROUP BY cluster, customer_count
)
SELECT
    *,
    (row_number() OVER (ORDER BY round(score, 9) DESC, cluster) - 1)::INT AS position,
    coalesce(['Champions', 'High Value Customers', 'Potential Loyalists', 'At Risk'][position + 1], 'Lost') AS segment
FROM scored
