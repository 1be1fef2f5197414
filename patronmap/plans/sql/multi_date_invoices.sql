SELECT invoice_no, count(DISTINCT invoice_date) AS date_count
FROM invoice_lines
WHERE invoice_no IS NOT NULL
GROUP BY invoice_no
HAVING date_count > 1
