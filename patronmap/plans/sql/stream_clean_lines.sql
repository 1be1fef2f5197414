SELECT
    line_id, sent_at,
    invoice_no, stock_code, description, quantity, day AS invoice_date, unit_price, customer_id, country,
    is_return, amount
FROM judged_lines
WHERE source = 'feed' AND is_clean
