"""Explicit schemas for the tables shared between jobs. Schema inference is never used."""

DOC_CLASSES = "label bigint, category string"

STOP_WORDS = "word string"

SCANS = "scan_id bigint, split string, image binary, label int, category string, width int, height int"

FILES = "path string, modified_at timestamp, size_bytes bigint, content binary"

MANIFEST_FRAGMENT = "image_path string, category string, label int, added_in_run int"

GOLD = "image_path string, category string, label int, split string, ocr_text string"

SCORES = (
    "image_path string, model_name string, split string, label int, probs array<double>, "
    "scored_at timestamp"
)

AGENT_RESULTS = (
    "event_offset bigint, archive_path string, stored boolean, sha256 string"
)

DEAD_LETTERS = "offset bigint, sent_at timestamp, reason string, value binary"
