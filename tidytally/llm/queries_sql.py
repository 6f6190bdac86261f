"""Exact DuckDB SQL reference implementations of selected corpus queries, with no sketching or hash-based matching."""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

MINHASH_NEAR_DEDUP = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, CASE WHEN len(words) = 0 THEN [] ELSE list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) END AS shingles
    FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION
    SELECT links.doc_id, reached FROM links JOIN reachable ON reachable.doc_id = other_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
"""

BENCHMARK_DECONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 10) AS size FROM benchmark WHERE len(words) > 0
), item_windows AS (
    SELECT item_id,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS span
    FROM items
), doc_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS span
    FROM docs JOIN (SELECT DISTINCT size FROM items) ON size <= len(words)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM doc_windows JOIN item_windows USING (span)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

LINE_DEDUP = """
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS key FROM lines
), widespread AS (
    SELECT key, true AS goes FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT [source]) >= 7
), stripped AS (
    SELECT doc_id, count(goes) AS n_lines,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (WHERE goes IS NULL), '') AS text
    FROM keyed LEFT JOIN widespread USING (key)
    GROUP BY doc_id
)
SELECT doc_id, stripped.text, coalesce(n_lines, 0) AS n_removed_lines FROM documents LEFT JOIN stripped USING (doc_id)
"""
