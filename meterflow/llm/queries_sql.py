"""Brute-force DuckDB reference queries that the tests use to verify the corpus reports."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), runs AS (
    SELECT doc_id, n, place, concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM numbered WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM runs WHERE place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT s.doc_id, other_id FROM shared s JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * common >= 85 * (a.n + b.n - common)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT r.doc_id, l.other_id FROM reached r JOIN links l ON l.doc_id = r.other_id
)
SELECT doc_id, n AS n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BASE_PHRASE_POSITIONS = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM worded
), runs AS (
    SELECT doc_id, place, concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward, '') AS run
    FROM numbered WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), places AS (
    SELECT doc_id, place, CASE
        WHEN run LIKE 'cc by %' THEN 'cc-by'
        WHEN run = 'general public license ' THEN 'gpl'
        WHEN run = 'all rights reserved ' THEN 'reserved'
    END AS family FROM runs WHERE family IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(family) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT family, ',' ORDER BY family), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id) GROUP BY doc_id, len(words)
"""
