"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))]
    ) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n_shingles, min(one) AS component_id, min(one) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

REPEATED_PASSAGES_SQL = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data, octet_length(data) AS n_bytes FROM documents
), windows AS (
    SELECT doc_id, unnest(range(n_bytes - 49)) AS start,
        unnest([data[i + 1:i + 50] FOR i IN range(n_bytes - 49)]) AS content
    FROM texts
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), edges AS (
    SELECT doc_id, start, lag(start + 50) OVER (PARTITION BY doc_id ORDER BY start) AS last_end
    FROM (FROM repeats UNION ALL SELECT doc_id, n_bytes FROM texts)
), gaps AS (
    SELECT doc_id, n_bytes, start, hex(data[coalesce(last_end, 0) + 1:start]) AS kept
    FROM edges JOIN texts USING (doc_id) WHERE last_end IS NULL OR start > last_end
)
SELECT doc_id, n_bytes, (n_bytes - sum(length(kept)) // 2)::BIGINT AS n_removed,
    count(*) FILTER (start < n_bytes) AS n_spans,
    sha256(unhex(string_agg(kept, '' ORDER BY start))) AS kept_sha256
FROM gaps GROUP BY doc_id, n_bytes
"""
