SELECT
    country, count(*) AS line_count, count(*) / sum(count(*)) OVER () AS percentage,
    (row_number() OVER (ORDER BY count(*) DESC, country) - 1)::INT AS position
FROM invoice_lines
WHERE customer_id IS NOT NULL AND country IS NOT NULL
GROUP BY country
