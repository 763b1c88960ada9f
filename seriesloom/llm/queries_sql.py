"""Naive DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_LOWER = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = (
    rf"regexp_extract_all({_LOWER.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item_id, words, least(len(words), 10) AS width
          FROM (SELECT item_id, {_WORDS} AS words FROM benchmark) WHERE len(words) > 0),
windows AS (
    SELECT item_id, unnest([array_to_string(words[s : s + width - 1], ' ')
                            FOR s IN range(1, len(words) - width + 2)]) AS phrase
    FROM items),
phrases AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first,
           unnest([array_to_string(words[s : s + width - 1], ' ') FOR s IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM items)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(first, first + width)) AS place FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

EXACT_REPEATS = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_LOWER.format("text")} AS folded FROM documents)
WINDOW same AS (PARTITION BY folded)
"""

URL_VERDICTS = f"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
urls AS (
    SELECT page_id, {_LOWER.format("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""
