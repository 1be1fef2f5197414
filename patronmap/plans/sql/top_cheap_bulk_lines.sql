WITH cheap AS (
    SELECT quantity, unit_price FROM year_lines WHERE NOT no_customer AND quantity IS NOT NULL AND unit_price < 1
)
SELECT
    stage, (row_number() OVER (PARTITION BY stage ORDER BY quantity DESC, unit_price) - 1)::INT AS position,
    quantity, unit_price
FROM (SELECT 'before' AS stage, * FROM cheap UNION ALL SELECT 'after', * FROM cheap WHERE unit_price > 0)
QUALIFY position < 10
