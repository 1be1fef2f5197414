WITH cells AS (
    SELECT
        unnest(['quantity', 'unit_price', 'customer_id']) AS attribute,
        unnest([quantity, unit_price, customer_id]::DOUBLE[]) AS x
    FROM year_lines WHERE NOT no_customer
), centred AS (
    SELECT *, x - avg(x) OVER (PARTITION BY attribute) AS deviation FROM cells
)
SELECT
    attribute, min(x) AS min, max(x) AS max, max(x) - min(x) AS range, avg(x) AS mean, median(x) AS median,
    stddev_pop(x) AS std,
    CASE WHEN count(x) >= 3 THEN if(min(x) = max(x), 0, skewness(deviation)) END AS skew,
    CASE WHEN count(x) >= 4 THEN if(min(x) = max(x), 0, kurtosis(deviation)) END AS kurtosis
FROM (VALUES ('quantity'), ('unit_price'), ('customer_id')) wanted(attribute) LEFT JOIN centred USING (attribute)
GROUP BY attribute
