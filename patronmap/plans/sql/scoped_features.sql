-- The 17 features, heavy returners included, for each selection of lines (scope) that some query uses.
WITH month_ends AS (
    SELECT DISTINCT last_day(day) AS as_of FROM year_lines WHERE is_clean AND NOT is_return
), scoped AS (
    SELECT 'year' AS scope, * FROM year_lines WHERE is_clean
    UNION ALL SELECT 'strict year', * FROM year_lines WHERE is_clean AND (is_return OR quantity > 0)
    UNION ALL SELECT 'year and feed', * FROM judged_lines WHERE is_clean
    UNION ALL SELECT 'strict year and feed', * FROM judged_lines WHERE is_clean AND (is_return OR quantity > 0)
    UNION ALL SELECT as_of::VARCHAR, line.* FROM year_lines line JOIN month_ends ON day <= as_of WHERE is_clean
), bought AS (
    SELECT
        scope, customer_id,
        round(fsum(amount), 6) AS gross_revenue,
        max(max(day)) OVER (PARTITION BY scope) - max(day) AS recency_days,
        count(DISTINCT invoice_no) AS frequency,
        max(day) - min(day) AS lifetime,
        sum(quantity)::BIGINT AS total_items,
        count(DISTINCT stock_code) AS unique_products,
        coalesce(avg(gap), 0) AS avg_recency_days
    FROM (
        SELECT *, day - lag(day) OVER (PARTITION BY scope, customer_id ORDER BY day) AS gap
        FROM scoped WHERE NOT is_return
    )
    GROUP BY scope, customer_id
), returned AS (
    SELECT scope, customer_id, round(abs(fsum(amount)), 6) AS worth, count(DISTINCT invoice_no) AS orders
    FROM scoped WHERE is_return GROUP BY ALL
)
SELECT
    scope, customer_id, gross_revenue, recency_days, frequency,
    gross_revenue / frequency AS avg_ticket,
    lifetime AS customer_lifetime_days,
    gross_revenue / greatest(lifetime, 1) AS revenue_velocity,
    total_items,
    total_items / (lifetime + 30) AS items_velocity,
    total_items / frequency AS basket_size,
    unique_products,
    total_items / unique_products AS product_loyalty,
    avg_recency_days,
    coalesce(worth, 0) AS return_value,
    coalesce(orders, 0) AS return_orders,
    return_orders / (return_orders + frequency) AS return_rate,
    if(gross_revenue > 0, least(return_value / gross_revenue, 1), 0) AS return_value_ratio,
    gross_revenue - return_value AS net_revenue,
    net_revenue > 0 AND return_value_ratio < 0.95 AS qualifies
FROM bought LEFT JOIN returned USING (scope, customer_id)
