"""SQL equivalents of the plans in `plans.intake`."""

from pagemill.plans.warehouse_sql import (
    EVENTS,
    IS_IMAGE_NAME,
    VOCABULARY,
    has_text,
    decoded_files,
    term_counts,
)

_LIVE = f"""{VOCABULARY},
live AS (
    SELECT path AS image_path, layer AS ocr_text FROM {decoded_files("upload_files")}
    WHERE {IS_IMAGE_NAME} AND {has_text("layer")})"""

ANNOUNCEMENTS = f"""
SELECT regexp_replace(path, '^/srv/intake/', '') AS file_path, 'INBOUND' AS status,
       string_split(path, '/')[-1] AS file_name
FROM upload_files WHERE {IS_IMAGE_NAME}
"""

LATER_EVENTS = f"""
WITH {EVENTS}
SELECT event_offset, file_path, status FROM events
QUALIFY row_number() OVER (ORDER BY event_offset) > count(*) OVER () // 2 AND file_path IS NOT NULL
"""

RESOLVED_EVENTS = f"""
WITH {EVENTS}
SELECT event_offset,
       CASE WHEN target IS NULL THEN 'malformed' WHEN path IS NULL THEN 'missing' ELSE 'found'
       END AS outcome,
       target, string_split(target, '/')[-1] AS file_name,
       octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM events LEFT JOIN upload_files ON path = target
"""

UPLOAD_STATES = f"""
WITH {EVENTS},
announced AS (
    SELECT target AS path, count(*) AS n, min(event_offset) AS first_offset,
           max(event_offset) AS last_offset
    FROM events WHERE target IS NOT NULL GROUP BY target)
SELECT path,
       CASE WHEN modified_at IS NULL THEN 'file_missing'
            WHEN NOT {IS_IMAGE_NAME} THEN 'wrong_type'
            WHEN n IS NULL THEN 'unannounced' WHEN n > 1 THEN 'repeated' ELSE 'ok' END AS state,
       coalesce(n, 0) AS n_events, first_offset, last_offset
FROM upload_files FULL JOIN announced USING (path)
"""

ANNOUNCEMENT_DELAYS = f"""
WITH {EVENTS}
SELECT path, count(event_offset) AS n_events,
       first(event_offset ORDER BY sent_at, event_offset) AS first_offset,
       min(epoch_us(sent_at) - epoch_us(modified_at)) AS delay_micros
FROM upload_files LEFT JOIN events
    ON target = path AND epoch_us(sent_at) - epoch_us(modified_at) BETWEEN -60000000 AND 600000000
GROUP BY path
"""

UPLOAD_KEYWORDS = f"""
WITH {_LIVE}
SELECT image_path AS path,
       row_number() OVER (PARTITION BY image_path ORDER BY tf * idf DESC, term)::INT AS position,
       term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY image_path)) AS weight
FROM {term_counts("live")} JOIN vocabulary USING (term)
QUALIFY position <= 5
"""

DRIFTING_TERMS = f"""
WITH {_LIVE},
shares AS (
    SELECT term, coalesce(t.n, 0) AS train_pages, coalesce(l.n, 0) AS live_pages,
           (SELECT count(*) FROM training) AS n_train, (SELECT count(*) FROM live) AS n_live
    FROM (SELECT term, count(*) AS n FROM {term_counts("training")} GROUP BY term) t
    FULL JOIN (SELECT term, count(*) AS n FROM {term_counts("live")} GROUP BY term) l USING (term))
SELECT term, train_pages, live_pages,
       (live_pages * n_train - train_pages * n_live) / (n_train * n_live) AS shift,
       term IN (SELECT term FROM vocabulary) AS in_vocabulary
FROM shares WHERE n_train > 0 AND n_live > 0 ORDER BY abs(shift) DESC, term LIMIT 100
"""
