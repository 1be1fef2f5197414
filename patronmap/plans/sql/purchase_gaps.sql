SELECT
    customer_id, row_number() OVER by_date AS line_no, invoice_date,
    invoice_date - lag(invoice_date) OVER by_date AS days_between
FROM clean_invoice_lines
WHERE NOT is_return
WINDOW by_date AS (PARTITION BY customer_id ORDER BY invoice_date)
