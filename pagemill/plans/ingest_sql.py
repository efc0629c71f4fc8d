"""SQL equivalents of the plans in `plans.ingest`."""

from pagemill.plans.warehouse_sql import MESSAGES, to_single_line, decoded_files

_LATEST_FILES = f"""{MESSAGES},
latest AS (SELECT path, arg_max(content, msg_offset) AS content FROM payloads GROUP BY path)"""

INGESTED_FILES = f"""
WITH {_LATEST_FILES}
SELECT path, octet_length(content) AS size_bytes, sha256(content) AS sha256 FROM latest
"""

INGEST_RUNS = f"""
WITH {MESSAGES},
arrivals AS (
    SELECT msg_offset,
           CASE WHEN row_number() OVER (ORDER BY msg_offset) <= count(*) OVER () // 2
                THEN 1 ELSE 2 END AS run_no
    FROM image_messages),
runs AS (SELECT unnest([1, 2, 3]) AS run_no),
consumed AS (
    SELECT run_no, count(msg_offset) AS n_read, count(reason) AS n_rejected
    FROM runs LEFT JOIN arrivals USING (run_no) LEFT JOIN messages USING (msg_offset)
    GROUP BY run_no),
files AS (
    SELECT runs.run_no, path, arg_max(length(image_bytes), msg_offset) AS size
    FROM accepted JOIN arrivals USING (msg_offset) JOIN runs ON arrivals.run_no <= runs.run_no
    GROUP BY ALL)
SELECT run_no, n_read, n_read - n_rejected AS n_stored, n_rejected,
       count(path) AS n_files, coalesce(sum(size), 0)::BIGINT AS total_bytes
FROM consumed LEFT JOIN files USING (run_no) GROUP BY ALL
"""

DEAD_LETTERS = f"""
WITH {MESSAGES}
SELECT msg_offset, reason, octet_length(value) AS value_bytes FROM messages WHERE reason IS NOT NULL
"""

DECODED_MESSAGES = f"""
WITH {MESSAGES}
SELECT msg_offset, image_id, split, label, category, width, height,
       octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM payloads
"""

MERGED_ZONE = f"""
WITH {_LATEST_FILES}
SELECT path,
       CASE WHEN stored.content IS NULL THEN 'inserted'
            WHEN latest.content IS NULL THEN 'untouched'
            WHEN stored.content = latest.content THEN 'identical' ELSE 'replaced' END AS action,
       octet_length(coalesce(latest.content, stored.content)) AS size_bytes,
       sha256(coalesce(latest.content, stored.content)) AS sha256
FROM raw_files stored FULL JOIN latest USING (path)
"""

LATEST_PAGE_TEXTS = f"""
WITH {MESSAGES},
latest AS (
    SELECT * FROM payloads
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY split, image_id))
SELECT split, image_id, msg_offset, label, folder_category AS category,
       {to_single_line("layer")} AS ocr_text, layer IS NULL AS ocr_failed
FROM {decoded_files("latest")}
"""

SPLIT_COUNTS = f"""
WITH {MESSAGES}
SELECT name AS split, count(msg_offset) AS n_messages
FROM (SELECT unnest(['train', 'test', 'validation', 'total']) AS name)
LEFT JOIN accepted ON name IN (accepted.split, 'total')
GROUP BY name
"""

HOURLY_THROUGHPUT = f"""
WITH {MESSAGES}
SELECT date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS hour_start, split,
       count(*) AS n_messages, count(DISTINCT image_id) AS n_pages,
       sum(octet_length(value))::BIGINT AS wire_bytes,
       sum(length(image_bytes))::BIGINT AS payload_bytes
FROM accepted GROUP BY ALL
"""

MILESTONES = f"""
WITH {MESSAGES}
SELECT count(*) OVER so_far AS n_saved, msg_offset,
       count(*) FILTER (split = 'train') OVER so_far AS n_train,
       count(*) FILTER (split = 'test') OVER so_far AS n_test,
       count(*) FILTER (split = 'validation') OVER so_far AS n_validation
FROM accepted WINDOW so_far AS (ORDER BY msg_offset)
QUALIFY n_saved % 500 = 0 OR n_saved = count(*) OVER ()
"""

ID_GAPS = f"""
WITH {MESSAGES},
steps AS (
    SELECT split, image_id, lag(image_id) OVER (PARTITION BY split ORDER BY image_id) AS previous
    FROM accepted)
SELECT split, previous + 1 AS first_id, image_id - 1 AS last_id,
       image_id - previous - 1 AS n_missing
FROM steps WHERE image_id - previous > 1
"""

STALE_FILES = f"""
WITH {MESSAGES},
placements AS (
    SELECT path, split, image_id, max(msg_offset) AS last_offset FROM accepted GROUP BY ALL)
SELECT path AS stale_path, split, image_id, arg_max(path, last_offset) OVER page AS current_path,
       last_offset, max(last_offset) OVER page AS current_offset
FROM placements WINDOW page AS (PARTITION BY split, image_id)
QUALIFY last_offset < current_offset
"""
