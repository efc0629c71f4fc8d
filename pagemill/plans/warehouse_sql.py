"""Common table expressions over the standard tables, in DuckDB's dialect.

They are derived from the data definitions and share no code with the Spark jobs, so a bug in
either implementation shows up as a mismatch between the two.
"""

SPACE = (
    r"\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

IS_IMAGE_NAME = r"regexp_matches(path, '(?i)\.(jpg|jpeg|png)$')"


def has_text(text: str) -> str:
    """Return a SQL predicate that checks `text` is not null, empty or whitespace-only."""
    return f"coalesce(regexp_matches({text}, '[^{SPACE}]'), false)"


def to_single_line(text: str) -> str:
    """Return SQL that trims `text`, replaces line feeds with spaces and maps null to ''."""
    stripped = f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"
    return f"coalesce(replace({stripped}, chr(10), ' '), '')"


def decoded_files(files: str) -> str:
    """Return a subquery that adds the `format` and text `layer` parsed from each file's `content`.

    Both are null for corrupt images. SQL cannot decode pixels, so images are validated only by
    their signature and end marker.
    """
    return f"""(
    SELECT * EXCLUDE (digits, head),
           CASE WHEN format IS NULL THEN NULL
                WHEN head = 0 THEN ''
                WHEN format = 'jpeg' THEN decode(unhex(substr(
                    digits, head + 5, 2 * (('0x' || substr(digits, head + 1, 4))::INT - 2))))
                ELSE decode(unhex(substr(
                    digits, head + 1, 2 * (('0x' || substr(digits, head - 39, 8))::INT - 12))))
           END AS layer
    FROM (
        SELECT *,
               hex(content) AS digits,
               CASE WHEN digits LIKE 'FFD8FF%FFD9' THEN 'jpeg'
                    WHEN digits LIKE '89504E470D0A1A0A%49454E44AE426082' THEN 'png' END AS format,
               length(CASE format
                   WHEN 'jpeg' THEN regexp_extract(digits, '^(..)*?FFFE')
                   ELSE regexp_extract(digits, '^(..)*?' || hex('iTXtComment') || '0000000000')
               END) AS head
        FROM {files}))"""


def _json_document(table: str) -> str:
    return f"""(
    SELECT *, CASE WHEN json_valid(text) THEN CASE json_type(text) WHEN 'OBJECT' THEN text END
              END AS doc
    FROM (SELECT *, try(decode(value)) AS text FROM {table}))"""


def _json_integer(key: str, sql_type: str) -> str:
    is_integer = f"json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(doc ->> '$.{key}' AS {sql_type}) END"


def _json_string(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN doc ->> '$.{key}' END"


# `messages` has every message with its rejection reason, `accepted` keeps the valid ones, and
# `payloads` adds their decoded file bytes as `content`.
MESSAGES = rf"""
message_fields AS (
    SELECT msg_offset, sent_at, value, doc IS NOT NULL AS is_object,
           {_json_integer("id", "BIGINT")} AS image_id,
           {_json_string("split")} AS split,
           {_json_integer("label", "INT")} AS label,
           {_json_string("category")} AS category,
           {_json_integer("width", "INT")} AS width,
           {_json_integer("height", "INT")} AS height,
           {_json_string("image_bytes")} AS image_bytes
    FROM {_json_document("image_messages")}),
messages AS (
    SELECT *,
           CASE WHEN NOT is_object THEN 'json'
                WHEN (image_id >= 0) IS NOT TRUE THEN 'id'
                WHEN (split IN ('train', 'test', 'validation')) IS NOT TRUE THEN 'split'
                WHEN (label >= 0) IS NOT TRUE THEN 'label'
                WHEN regexp_full_match(category, '[A-Za-z0-9_ ]+') IS NOT TRUE THEN 'category'
                WHEN regexp_matches(image_bytes, '[^\x00-\xFF]') IS NOT FALSE THEN 'image_bytes'
           END AS reason
    FROM message_fields),
accepted AS (
    SELECT *,
           replace(lower(category), ' ', '_') AS folder_category,
           printf('/data/raw/scans/%s/%s_class_%d/img_%d.jpg',
                  split, folder_category, label, image_id) AS path
    FROM messages WHERE reason IS NULL),
payloads AS (
    SELECT *, unhex(coalesce(array_to_string(
        [printf('%02x', unicode(c)) FOR c IN regexp_extract_all(image_bytes, '(?s).')], ''), ''
    )) AS content
    FROM accepted)"""

# `events` has every event; `file_path` and `target` are null for malformed events.
EVENTS = f"""
events AS (
    SELECT event_offset, sent_at,
           nullif({_json_string("file_path")}, '') AS file_path,
           {_json_string("status")} AS status,
           CASE WHEN file_path LIKE '/%' THEN file_path ELSE '/srv/intake/' || file_path
           END AS target
    FROM {_json_document("inbound_events")})"""

# `zone` has every raw file with metadata parsed from its path. `manifest` excludes empty and
# hidden files.
MANIFEST = """
zone AS (
    SELECT *,
           path AS image_path,
           string_split(path, '/') AS names,
           size_bytes <> 0 AND len([n FOR n IN names IF n[1] IN ('_', '.')]) = 0 AS listed,
           coalesce([n FOR n IN names[:-2] IF n IN ('train', 'test', 'validation')][1], '')
               AS split,
           [n FOR n IN names[:-2] IF regexp_full_match(n, '[A-Za-z0-9_ ]+_class_[0-9]+')][1]
               AS class_folder,
           coalesce(replace(lower(regexp_replace(class_folder, '_class_[0-9]+$', '')), ' ', '_'),
                    '') AS category,
           try_cast(regexp_extract(class_folder, '[0-9]+$') AS INT) AS label
    FROM raw_files),
manifest AS (SELECT * FROM zone WHERE listed)"""

# `readable` has the gold pages with text, `usable` keeps those with a valid label, and `training`
# restricts `usable` to the train split.
PAGES = f"""
readable AS (SELECT * FROM gold_pages WHERE {has_text("ocr_text")}),
usable AS (SELECT * FROM readable WHERE label BETWEEN 0 AND 15),
training AS (SELECT * FROM usable WHERE split = 'train')"""

TOKENS = r"regexp_extract_all(lower(ocr_text), '[\p{L}\p{N}_]{2,}')"


def term_counts(pages: str) -> str:
    """Return a subquery of per-page term frequencies (`image_path, term, tf`) for `pages`."""
    return f"""(
    SELECT image_path, term, count(*) AS tf
    FROM (SELECT image_path, unnest({TOKENS}) AS term FROM {pages})
    WHERE term NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL)"""


def vocabulary_cte(pages: str) -> str:
    """Return the `vocabulary` CTE, fitted on `pages`."""
    return f"""
vocabulary AS (
    SELECT term, sum(tf)::BIGINT AS occurrences, count(*) AS df,
           ln((1 + (SELECT count(*) FROM {pages})) / (1 + count(*))) + 1 AS idf
    FROM {term_counts(pages)}
    GROUP BY term ORDER BY occurrences DESC, term LIMIT 5000)"""


VOCABULARY = f"{PAGES},{vocabulary_cte('training')}"

# `scores` deduplicates the score log and adds a prediction where the probabilities are complete.
# `assessed` compares predictions with valid labels, and `filed` maps scores to categories.
SCORES = """
scores AS (
    SELECT *,
           coalesce(len([p FOR p IN probs IF p BETWEEN 0 AND 1]) = 16 AND len(probs) = 16, false)
               AS complete,
           CASE WHEN complete THEN list_max(probs) END AS top,
           CASE WHEN complete THEN list_position(probs, list_max(probs)) - 1 END AS prediction
    FROM (SELECT DISTINCT ON (image_path, model_name) * FROM page_scores)),
assessed AS (
    SELECT *, prediction = label AS correct FROM scores WHERE complete AND label BETWEEN 0 AND 15),
filed AS (
    SELECT s.*, coalesce(c.category, 'Unreadable') AS category
    FROM scores s LEFT JOIN doc_classes c ON c.label = s.prediction
    WHERE complete OR probs IS NULL)"""
