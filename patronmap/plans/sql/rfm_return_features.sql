WITH bought AS (
    SELECT
        customer_id,
        round(fsum(amount), 6) AS gross_revenue,
        max(max(day)) OVER () - max(day) AS recency_days,
        count(DISTINCT invoice_no) AS frequency
    FROM year_lines WHERE is_usable AND NOT is_return GROUP BY customer_id
), returned AS (
    SELECT customer_id, round(abs(fsum(amount)), 6) AS worth, count(DISTINCT invoice_no) AS orders
    FROM year_lines WHERE is_usable AND is_return GROUP BY customer_id
)
SELECT
    bought.*,
    gross_revenue / frequency AS avg_ticket,
    coalesce(worth, 0) AS return_value,
    coalesce(orders, 0) AS return_orders,
    return_orders / frequency AS return_rate,
    if(gross_revenue = 0, 0, return_value / gross_revenue) AS return_value_ratio
FROM bought LEFT JOIN returned USING (customer_id)
