SELECT
    customer_id,
    round(fsum(amount), 6) AS gross_revenue,
    max(max(day)) OVER () - max(day) AS recency_days,
    count(DISTINCT invoice_no) AS frequency,
    max(day) AS last_date
FROM judged_lines
WHERE source = 'feed' AND is_usable
GROUP BY customer_id
