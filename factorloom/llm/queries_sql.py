"""DuckDB equivalents of the corpus reports that can be expressed in SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS kind, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', 0, item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT kind, row_no, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE kind = 'item' AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT kind, row_no, id, size, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([array_to_string(words[i : i + size - 1], ' ')
            FOR i IN range(1, len(words) - size + 2)]) AS wording
    FROM worded JOIN sizes ON kind = 'document' OR size = least(len(words), 10)
), hits AS (
    SELECT d.row_no, i.id::VARCHAR AS item, unnest(range(d.first, d.first + d.size)) AS word_no
    FROM windows d JOIN windows i USING (wording)
    WHERE d.kind = 'document' AND i.kind = 'item'
), totals AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (row_no)
WHERE kind = 'document'
"""

ARCHIVED_PAGES = """
WITH measured AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), compared AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM measured
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, url
FROM compared
"""
