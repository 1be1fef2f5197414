SELECT invoice_no, stock_code, description, quantity, day AS invoice_date, unit_price, customer_id, country
FROM year_lines
WHERE is_usable AND customer_id NOT IN (SELECT customer_id FROM rfm_return_features)
