WITH vectors AS (
    SELECT customer_id, [gross_revenue, recency_days, frequency, avg_ticket] AS point FROM rfm_ticket_features
), pairs AS (
    SELECT a.customer_id, b.customer_id AS neighbour_id, list_distance(a.point, b.point) AS distance
    FROM vectors a JOIN vectors b ON a.customer_id <> b.customer_id
)
SELECT
    customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY round(distance, 6), neighbour_id) - 1)::INT AS position,
    neighbour_id, distance
FROM pairs
QUALIFY position < 7
