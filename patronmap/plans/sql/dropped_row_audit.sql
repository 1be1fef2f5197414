WITH charged AS (
    SELECT CASE
        WHEN no_customer THEN 1 WHEN unreadable_date THEN 2 WHEN price_not_positive THEN 3
        WHEN code_not_digits THEN 4 WHEN incomplete THEN 5 ELSE 6 END AS failed
    FROM year_lines
)
SELECT
    step, rule,
    (SELECT count(*) FROM charged WHERE failed = step) AS removed,
    (SELECT count(*) FROM charged WHERE failed > step) AS remaining,
    (SELECT avg((failed = step)::INT) FROM charged) AS share_removed
FROM (
    VALUES (1, 'no_customer'), (2, 'unreadable_date'), (3, 'price_not_positive'), (4, 'code_not_digits'),
           (5, 'incomplete')
) rules(step, rule)
