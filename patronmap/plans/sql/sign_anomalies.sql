SELECT
    customer_id, invoice_no, stock_code, invoice_date, quantity, unit_price,
    if(is_return, 'positive_return', 'negative_purchase') AS reason
FROM clean_invoice_lines
WHERE if(is_return, quantity > 0, quantity < 0)
