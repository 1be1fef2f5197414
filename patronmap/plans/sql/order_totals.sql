SELECT
    customer_id, invoice_no, is_return, min(invoice_date) AS invoice_date,
    count(*) AS line_count, sum(quantity)::BIGINT AS units, round(fsum(amount), 6) AS amount
FROM clean_invoice_lines
GROUP BY customer_id, invoice_no, is_return
