"""DuckDB reference queries that define expected job results independently of the Spark code."""

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM texts WINDOW copies AS (PARTITION BY text)
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
                                      lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""
