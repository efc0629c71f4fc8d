"""Reference SQL for the plans in `plans.dataset` that do not require image decoding."""

SPLIT_PROFILE = """
SELECT split, count(*) AS n_images, count(DISTINCT label) AS n_classes,
       list_sort(list_distinct(list(label))) AS labels
FROM source_scans GROUP BY split
"""

FIRST_SCANS = """
SELECT split, row_number() OVER (PARTITION BY split ORDER BY scan_id) - 1 AS image_id,
       scan_id, label
FROM source_scans QUALIFY image_id < 20
"""

SIZE_GATE_AUDIT = """
WITH assessed AS (
    SELECT split, octet_length(image) AS size,
           CASE WHEN label IS NULL OR coalesce(size, 0) = 0 THEN 'failed'
                WHEN size > 4000 THEN 'oversize' ELSE 'sent' END AS verdict
    FROM source_scans)
SELECT coalesce(split, 'total') AS split,
       count(*) AS seen,
       count(*) FILTER (verdict = 'sent') AS sent,
       count(*) FILTER (verdict <> 'sent') AS skipped,
       count(*) FILTER (verdict = 'failed') AS failed,
       count(*) FILTER (verdict = 'oversize') AS oversize,
       coalesce(sum(size) FILTER (verdict = 'sent'), 0)::BIGINT AS sent_bytes
FROM assessed GROUP BY ROLLUP (assessed.split)
"""
