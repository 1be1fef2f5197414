SELECT
    count(*) AS customers_before,
    count(*) FILTER (net_revenue <= 0) AS removed_net,
    count(*) FILTER (return_value_ratio >= 0.95) AS removed_ratio,
    count(*) FILTER (NOT qualifies) AS removed_total,
    count(*) FILTER (qualifies) AS customers_after,
    removed_total / nullif(customers_before, 0) AS share_removed
FROM scoped_features
WHERE scope = 'strict year'
