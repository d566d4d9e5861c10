"""DuckDB reference implementations of the corpus queries expressible in SQL, used by the tests."""

_LOWERCASE_TEXT_SQL = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

FREQUENT_LINE_REMOVAL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (
    SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS line_no FROM split
),
keyed AS (
    SELECT *, regexp_replace({_LOWERCASE_TEXT_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
),
judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1), lambda i: array_to_string(words[i:i + 9], ' ')
    )) AS passage
    FROM items WHERE len(words) > 0
),
passages AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' ')
    )) AS passage
    FROM docs, (SELECT DISTINCT size FROM windows)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS position
    FROM passages JOIN windows USING (size, passage)
)
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT position) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(position) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id
"""
