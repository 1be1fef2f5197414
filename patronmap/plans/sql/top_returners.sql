SELECT
    (row_number() OVER (ORDER BY return_value_ratio DESC, customer_id) - 1)::INT AS position,
    customer_id, gross_revenue, return_value, return_orders, return_value_ratio
FROM scoped_features
WHERE scope = 'strict year'
QUALIFY position < 20
