"""DuckDB SQL equivalents of selected plans. Queries read views named after the input tables."""

EXACT_DEDUP_SQL = r"""
WITH forms AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS form
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY form ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY form) AS group_size,
       doc_id = keep_id AS kept,
       sha256(form) AS text_sha256
FROM forms
"""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, count(*) OVER ahead AS n_ahead, sha256(string_agg(word, ' ') OVER ahead) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, n_ahead = 50 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

PAGE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, 1 + 5 * digit, 5))::INT]
           FOR digit IN range(32)
       ], '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM payloads
"""
