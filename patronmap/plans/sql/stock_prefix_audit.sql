SELECT
    regexp_extract(stock_code, '^[A-Za-z]*') AS prefix, count(DISTINCT stock_code) AS codes, count(*) AS line_count
FROM invoice_lines
WHERE customer_id IS NOT NULL AND regexp_matches(stock_code, '[A-Za-z]')
GROUP BY ALL
