SELECT
    customer_id,
    round(fsum(amount), 6) AS gross_revenue,
    max(max(day)) OVER () - max(day) AS recency_days,
    count(DISTINCT invoice_no) AS frequency,
    gross_revenue / count(*) AS avg_ticket
FROM year_lines
WHERE is_usable
GROUP BY customer_id
