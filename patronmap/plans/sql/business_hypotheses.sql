WITH compared AS (
    SELECT *, if(feature IN ('recency_days', 'return_rate'), champion_mean < others_mean, champion_mean > others_mean)
        AS leads
    FROM champions_vs_others
), claims AS (
    SELECT
        'H1' AS hypothesis, champions / customers AS a, champion_revenue / total_revenue AS b,
        a < 0.2 AND b > 0.6 AS holds
    FROM programme_report
    UNION ALL
    SELECT 'H2', max(ratio) FILTER (feature = 'frequency') AS a, max(ratio) FILTER (feature = 'avg_ticket') AS b, a > b
    FROM compared
    UNION ALL
    SELECT 'H5', count(*) FILTER (leads), 3, bool_and(leads)
    FROM compared WHERE feature IN ('recency_days', 'unique_products', 'frequency')
    UNION ALL
    SELECT hypothesis, champion_mean, others_mean, leads
    FROM compared JOIN (
        VALUES ('H3', 'recency_days'), ('H4', 'unique_products'), ('H6', 'revenue_velocity'), ('H7', 'return_rate')
    ) simple(hypothesis, feature) USING (feature)
), judged AS (
    SELECT
        hypothesis, a AS value_a, b AS value_b,
        CASE WHEN holds THEN 'Confirmed' WHEN hypothesis = 'H1' THEN 'Partially Confirmed'
             WHEN hypothesis = 'H5' THEN 'Partially' ELSE 'Not Confirmed' END AS verdict
    FROM claims WHERE (SELECT champions < customers FROM programme_report)
)
SELECT hypothesis, value_a, value_b, verdict FROM claims LEFT JOIN judged USING (hypothesis)
