WITH champions AS (SELECT * FROM segmented_customers WHERE is_champion)
SELECT rule, feature, comparison, quantile::DOUBLE AS quantile, threshold
FROM (
    SELECT 'entry', 'gross_revenue', '>', 0.25, quantile_cont(gross_revenue, 0.25) FROM champions
    UNION ALL SELECT 'entry', 'recency_days', '<', 0.75, quantile_cont(recency_days, 0.75) FROM champions
    UNION ALL SELECT 'entry', 'frequency', '>', 0.5, quantile_cont(frequency, 0.5) FROM champions
    UNION ALL SELECT 'removal', 'return_rate', '>', 0.75, quantile_cont(return_rate, 0.75) FROM champions
    UNION ALL SELECT 'removal', 'recency_days', '>', 0.85, quantile_cont(recency_days, 0.85) FROM champions
    UNION ALL SELECT 'removal', 'frequency', '<', 0.25, quantile_cont(frequency, 0.25) FROM champions
) rules(rule, feature, comparison, quantile, threshold)
