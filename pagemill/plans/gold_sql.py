"""Reference SQL for the plans in `plans.gold`."""

from pagemill.plans.warehouse_sql import (
    MANIFEST,
    PAGES,
    has_text,
    to_single_line,
    decoded_files,
)

_EXTRACTED = f"""{MANIFEST},
extracted AS (
    SELECT image_path, split, category, label,
           {to_single_line("layer")} AS ocr_text, layer IS NULL AS ocr_failed
    FROM {decoded_files("manifest")})"""

EXTRACTED_TEXTS = f"""
WITH {_EXTRACTED}
SELECT * FROM extracted
"""

OCR_BACKLOG = f"""
WITH {MANIFEST}
SELECT m.split,
       CASE WHEN g.image_path IS NULL THEN 'unread'
            WHEN {has_text("ocr_text")} THEN 'read' ELSE 'blank' END AS state,
       count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes
FROM manifest m LEFT JOIN gold_pages g ON g.image_path = 'hdfs://store.invalid:9000' || m.path
GROUP BY ALL
"""

MERGED_GOLD = f"""
WITH {_EXTRACTED},
arriving AS (
    SELECT * REPLACE ('hdfs://store.invalid:9000' || image_path AS image_path) FROM extracted),
changes AS (
    SELECT image_path, category, label, split, ocr_text, 'inserted' AS action
    FROM arriving ANTI JOIN gold_pages USING (image_path)
    UNION ALL
    SELECT image_path, category, label, split, ocr_text, 'updated'
    FROM arriving SEMI JOIN gold_pages USING (image_path) WHERE NOT ocr_failed)
SELECT * FROM changes
UNION ALL
SELECT image_path, category, label, split, ocr_text, 'kept'
FROM gold_pages ANTI JOIN changes USING (image_path)
"""

RETRIED_PAGES = f"""
SELECT image_path,
       CASE WHEN path IS NULL THEN 'missing'
            WHEN layer IS NULL THEN 'broken'
            WHEN {has_text("layer")} THEN 'recovered' ELSE 'still_blank' END AS outcome,
       {to_single_line("layer")} AS ocr_text
FROM gold_pages g
LEFT JOIN {decoded_files("raw_files")}
    ON path = regexp_replace(image_path, '^hdfs://store[.]invalid:9000', '')
WHERE NOT {has_text("g.ocr_text")}
"""

CLEANING_COUNTS = f"""
SELECT count(*) AS loaded,
       count(*) FILTER ({has_text("ocr_text")}) AS kept,
       count(*) FILTER (NOT {has_text("ocr_text")}) AS removed,
       count(*) FILTER (ocr_text IS NULL) AS removed_null,
       count(ocr_text) FILTER (NOT {has_text("ocr_text")}) AS removed_blank
FROM gold_pages
"""

GOLD_PREVIEW = f"""
WITH {PAGES}
SELECT image_path, category, substr(ocr_text, 1, 200) || '...' AS snippet
FROM readable ORDER BY image_path LIMIT 5
"""

LABEL_NAMES = f"""
WITH {PAGES}
SELECT p.label, p.category, count(*) AS n_pages, c.label IS NOT NULL AS is_standard
FROM readable p LEFT JOIN doc_classes c ON c.label = p.label AND c.category = p.category
WHERE p.label IS NOT NULL GROUP BY ALL
"""

OCR_YIELD = f"""
SELECT c.label::INT AS label, c.category, count(image_path) AS n_pages,
       count(image_path) FILTER (NOT {has_text("ocr_text")}) AS n_blank,
       n_blank / nullif(n_pages, 0) AS blank_rate,
       (median(length(ocr_text)) FILTER ({has_text("ocr_text")}))::DOUBLE AS median_chars
FROM doc_classes c LEFT JOIN gold_pages p ON p.label = c.label
GROUP BY c.label, c.category
"""
