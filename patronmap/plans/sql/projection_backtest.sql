WITH purchases AS (
    SELECT * FROM judged_lines WHERE is_clean AND NOT is_return AND quantity > 0
), later AS (
    SELECT customer_id, fsum(amount) AS spent FROM purchases
    WHERE source = 'feed' AND day - (SELECT max(day) FROM purchases WHERE source = 'year') BETWEEN 1 AND 30
    GROUP BY customer_id
), compared AS (
    SELECT
        coalesce(segment, 'Unscored') AS segment, spent, coalesce(spent, 0) AS actual,
        coalesce(expected_revenue_30d, 0) AS plain, coalesce(expected_revenue_30d_adj, 0) AS adjusted
    FROM programme_members JOIN expected_revenue USING (customer_id) FULL JOIN later USING (customer_id)
)
SELECT
    segment, count(*) AS customers, count(spent) AS buyers, sum(actual) AS actual_revenue,
    sum(plain) AS expected_revenue_30d, sum(adjusted) AS expected_revenue_30d_adj,
    avg(abs(actual - plain)) AS mean_abs_error, avg(abs(actual - adjusted)) AS mean_abs_error_adj
FROM compared GROUP BY segment
