SELECT
    invoice_no, stock_code, description, quantity, day AS invoice_date, unit_price, customer_id, country,
    is_return, amount
FROM year_lines
WHERE is_clean
