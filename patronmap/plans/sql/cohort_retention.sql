WITH purchases AS (
    SELECT
        is_champion, customer_id, amount, day,
        date_trunc('month', min(day) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM year_lines JOIN programme_members USING (customer_id) WHERE is_clean AND NOT is_return AND quantity > 0
), calendar AS (
    SELECT cohort_month, unnest(range(date_diff('month', cohort_month, (SELECT max(day) FROM purchases)) + 1)) AS step
    FROM (SELECT DISTINCT cohort_month FROM purchases)
), aged AS (
    SELECT *, date_diff('month', cohort_month, day) AS age FROM purchases
)
SELECT
    is_champion, cohort_month, step::INT AS month_offset,
    count(DISTINCT customer_id) AS cohort_size,
    count(DISTINCT customer_id) FILTER (age = step) AS active_customers,
    active_customers / cohort_size AS retention,
    coalesce(fsum(amount) FILTER (age = step), 0) AS revenue,
    fsum(amount) FILTER (age <= step) / cohort_size AS lifetime_value
FROM aged JOIN calendar USING (cohort_month) GROUP BY is_champion, cohort_month, step
