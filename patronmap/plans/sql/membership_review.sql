WITH figures AS (
    SELECT
        *,
        (SELECT map(list(rule || ' ' || feature), list(round(threshold, 6))) FROM membership_thresholds) AS bar
    FROM scoped_features WHERE scope = 'strict year and feed' AND qualifies
)
SELECT
    customer_id,
    coalesce(is_champion, false) AS is_champion,
    round(gross_revenue, 6) > bar['entry gross_revenue'] AS entry_gross_revenue,
    round(recency_days, 6) < bar['entry recency_days'] AS entry_recency_days,
    round(frequency, 6) > bar['entry frequency'] AS entry_frequency,
    round(return_rate, 6) > bar['removal return_rate'] AS removal_return_rate,
    round(recency_days, 6) > bar['removal recency_days'] AS removal_recency_days,
    round(frequency, 6) < bar['removal frequency'] AS removal_frequency
FROM figures LEFT JOIN programme_members USING (customer_id)
