WITH delivered AS (
    SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, line_id, count(*) AS copies
    FROM invoice_feed GROUP BY ALL
)
SELECT
    sent_day,
    sum(copies)::BIGINT AS deliveries,
    count(*) AS line_count,
    count(*) FILTER (no_customer) AS no_customer,
    count(*) FILTER (unreadable_date) AS unreadable_date,
    count(*) FILTER (price_not_positive) AS price_not_positive,
    count(*) FILTER (code_not_digits) AS code_not_digits,
    count(*) FILTER (day < sent_day) AS backdated,
    count(*) FILTER (is_clean) AS kept
FROM delivered JOIN judged_lines USING (line_id)
GROUP BY sent_day
