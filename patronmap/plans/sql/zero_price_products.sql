SELECT
    stock_code, description, count(*) AS line_count,
    (row_number() OVER (ORDER BY count(*) DESC, stock_code, description) - 1)::INT AS position
FROM invoice_lines
WHERE customer_id IS NOT NULL AND unit_price = 0 AND stock_code IS NOT NULL AND description IS NOT NULL
GROUP BY stock_code, description
