"""Brute-force DuckDB SQL reference implementations of the deduplication queries."""

_LOWERCASED_DOCS_SQL = """
SELECT doc_id,
       translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS text
FROM documents
"""

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(text) AS text_sha256
FROM ({_LOWERCASED_DOCS_SQL})
WINDOW same_text AS (PARTITION BY text)
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM ({_LOWERCASED_DOCS_SQL})),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM worded
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
),
groups AS (
    SELECT doc_id, min(other) AS component_id, count(*) AS component_size FROM reached GROUP BY ALL
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, component_size,
       doc_id = component_id AS kept
FROM sets JOIN groups USING (doc_id)
"""
