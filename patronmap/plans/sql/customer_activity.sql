SELECT
    customer_id,
    min(invoice_date) FILTER (NOT is_return) AS first_purchase,
    max(invoice_date) FILTER (NOT is_return) AS last_purchase,
    last_purchase - first_purchase AS customer_lifetime_days,
    coalesce(round(abs(fsum(amount) FILTER (is_return)), 6), 0) AS return_value,
    count(DISTINCT invoice_no) FILTER (is_return) AS return_orders
FROM clean_invoice_lines
GROUP BY customer_id
