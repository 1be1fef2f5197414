-- Every line of the year and, once each, of the feed, with its parsed day and the cleaning rules that it fails.
WITH raw AS (
    SELECT 'year' AS source, * FROM invoice_lines
    UNION ALL BY NAME
    SELECT DISTINCT 'feed' AS source, * FROM invoice_feed
), dated AS (
    SELECT
        * REPLACE (CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price),
        CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}')
             THEN try_strptime(invoice_date, '%d-%b-%y')::DATE END AS day
    FROM raw
)
SELECT
    *,
    starts_with(invoice_no, 'C') AS is_return,
    quantity * unit_price AS amount,
    customer_id IS NULL AS no_customer,
    day IS NULL AS unreadable_date,
    NOT coalesce(unit_price > 0, false) AS price_not_positive,
    NOT coalesce(regexp_full_match(stock_code, '\p{Nd}+'), false) AS code_not_digits,
    invoice_no IS NULL OR quantity IS NULL AS incomplete,
    NOT (no_customer OR unreadable_date OR price_not_positive OR code_not_digits OR incomplete) AS is_clean,
    NOT (no_customer OR unreadable_date OR incomplete OR description IS NULL OR unit_price IS NULL) AS is_usable
FROM dated
