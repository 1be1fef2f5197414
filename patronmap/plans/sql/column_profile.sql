WITH staged AS (
    SELECT 'raw' AS stage, * FROM year_lines
    UNION ALL SELECT 'with_customer', * FROM year_lines WHERE NOT no_customer
), cells AS (
    SELECT
        stage,
        unnest(['invoice_no', 'stock_code', 'description', 'quantity',
                'invoice_date', 'unit_price', 'customer_id', 'country']) AS column_name,
        unnest([invoice_no, stock_code, description, quantity::VARCHAR,
                invoice_date, (unit_price + 0.0)::VARCHAR, customer_id::VARCHAR, country]) AS cell
    FROM staged
), wanted AS (
    SELECT
        stage,
        unnest(['invoice_no', 'stock_code', 'description', 'quantity',
                'invoice_date', 'unit_price', 'customer_id', 'country']) AS column_name
    FROM (VALUES ('raw'), ('with_customer')) stages(stage)
)
SELECT
    stage, column_name,
    CASE WHEN column_name IN ('quantity', 'unit_price', 'customer_id') THEN 'numeric'
         WHEN column_name = 'invoice_date' THEN 'date' ELSE 'categorical' END AS kind,
    count(cells.stage) AS row_count,
    row_count - count(cell) AS null_count,
    count(DISTINCT cell) + least(null_count, 1) AS distinct_values
FROM wanted LEFT JOIN cells USING (stage, column_name)
GROUP BY stage, column_name
