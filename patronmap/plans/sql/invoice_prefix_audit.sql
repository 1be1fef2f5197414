SELECT
    regexp_extract(invoice_no, '^[A-Za-z]*') AS prefix, count(DISTINCT invoice_no) AS invoices, count(*) AS line_count
FROM invoice_lines
WHERE customer_id IS NOT NULL AND regexp_matches(invoice_no, '[^0-9]')
GROUP BY ALL
