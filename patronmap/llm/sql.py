"""DuckDB SQL reference implementations of selected corpus queries over the tables in a data directory."""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT doc_id, item_id, least(len(words), 10) AS width, unnest(words) AS word, unnest(range(len(words))) AS start
    FROM split
), stretches AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id, item_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed
), windows AS (
    SELECT item_id, ahead AS phrase, width FROM stretches WHERE item_id IS NOT NULL AND len(ahead) = width
), phrases AS (
    SELECT doc_id, start, ahead[:width] AS phrase
    FROM (SELECT doc_id, start, ahead, unnest((SELECT list(DISTINCT width) FROM windows)) AS width
          FROM stretches WHERE item_id IS NULL)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM phrases JOIN windows USING (phrase)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids FROM hits GROUP BY ALL
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (doc_id)
WHERE item_id IS NULL
"""

URL_VERDICTS = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""
