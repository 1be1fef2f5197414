SELECT customer_id, revenue_velocity, total_items, items_velocity, return_orders, product_loyalty, cluster
FROM nearest_clusters
WHERE scope = 'year and feed'
