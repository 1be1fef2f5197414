SELECT customer_count, count(*) AS invoices
FROM (
    SELECT count(DISTINCT customer_id) AS customer_count
    FROM invoice_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no
)
GROUP BY customer_count
