"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

DEDUPLICATED_LINES = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS MATERIALIZED (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts)
), common AS (
    SELECT line_key, max(doc_id) AS owner
    FROM (SELECT DISTINCT line_key, doc_id FROM lines WHERE length(line_key) >= 40)
    GROUP BY line_key HAVING count(*) >= 5
), judged AS (
    SELECT lines.*, common.line_key IS NOT NULL AND doc_id IS DISTINCT FROM owner AS is_dropped
    FROM lines LEFT JOIN common ON lines.line_key = common.line_key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), judged AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS original,
        payload_bytes >= 100 AND page_id IS DISTINCT FROM original AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN original END AS refers_to
FROM judged
"""
