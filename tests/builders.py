"""Builders for synthetic test images, messages, pages and tables."""

import json
import math
import random
import struct
import zlib
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pagemill.ml.forest import ForestSettings
from pagemill.taxonomy import CLASS_NAMES, N_CLASSES

START = datetime(2024, 3, 10, 23, 30, tzinfo=timezone.utc)
STOP_WORDS = ["a", "and", "of", "the"]
SMALL_FOREST = ForestSettings(n_trees=12, max_depth=4)

PAGES = "image_path string, label int, ocr_text string"
RECORDS = "offset bigint, sent_at timestamp, value binary"

# Distinguishing keywords for three classes with non-contiguous labels.
CLASS_WORDS = {
    0: ["dear", "sincerely", "regards", "enclosed"],
    2: ["subject", "sent", "inbox", "forwarded"],
    11: ["invoice", "total", "due", "remit"],
}

GREY = 0
RGB = 2
PALETTE = 3
GREY_ALPHA = 4
RGBA = 6


def png(
    width: int = 2,
    height: int = 2,
    text: str | None = None,
    colour: int = GREY,
    depth: int = 8,
    pixel: bytes = b"\xc8",
    extra: Sequence[tuple[bytes, bytes]] = (),
    data: bytes | None = None,
) -> bytes:
    """Build a PNG with the `pixel` bytes repeated in each row. `data` overrides the IDAT payload."""
    channels = {GREY: 1, RGB: 3, PALETTE: 1, GREY_ALPHA: 2, RGBA: 4}[colour]
    row_bytes = math.ceil(width * channels * depth / 8)
    scanlines = (
        (b"\0" + (pixel * row_bytes)[:row_bytes]) * height if data is None else b""
    )
    text_chunks = (
        [] if text is None else [(b"iTXt", b"Comment\0\0\0\0\0" + text.encode())]
    )
    chunks = [
        (b"IHDR", struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, 0)),
        *text_chunks,
        *extra,
        (b"IDAT", zlib.compress(scanlines) if data is None else data),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
        for chunk_type, body in chunks
    )


def jpeg(
    text: str | None = None, width: int = 8, height: int = 8, channels: int = 3
) -> bytes:
    """Build a mid-grey baseline JPEG. Each block is two zero bits: zero DC delta, end of block."""
    component_ids = range(1, channels + 1)
    huffman_table = bytes([1] + [0] * 16)
    frame_header = struct.pack(">BHHB", 8, height, width, channels)
    segments = [
        *([] if text is None else [(0xFE, text.encode())]),
        (0xDB, bytes([0] + [1] * 64)),
        (0xC0, frame_header + b"".join(bytes([i, 0x11, 0]) for i in component_ids)),
        (0xC4, b"\x00" + huffman_table + b"\x10" + huffman_table),
        (
            0xDA,
            bytes([channels])
            + b"".join(bytes([i, 0]) for i in component_ids)
            + b"\x00\x3f\x00",
        ),
    ]
    n_bits = 2 * channels * math.ceil(width / 8) * math.ceil(height / 8)
    scan_data = ((1 << (-n_bits % 8)) - 1).to_bytes(math.ceil(n_bits / 8), "big")
    header = b"".join(
        struct.pack(">BBH", 0xFF, marker, len(body) + 2) + body
        for marker, body in segments
    )
    return b"\xff\xd8" + header + scan_data + b"\xff\xd9"


def make_message(image_id: object = 0, content: bytes = b"", **fields: object) -> bytes:
    """Build a JSON image message. Fields set to `...` are omitted."""
    defaults = {"id": image_id, "split": "train", "label": 15, "category": "memo"}
    payload = {"width": 8, "height": 8, "image_bytes": content.decode("latin-1")}
    merged = defaults | payload | fields
    return json.dumps(
        {key: value for key, value in merged.items() if value is not ...}
    ).encode()


def make_event(file_path: object, status: object = "INBOUND") -> bytes:
    return json.dumps({"file_path": file_path, "status": status}).encode()


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_records(values_by_offset: dict[int, bytes | None]) -> list[tuple]:
    """Build topic rows from messages keyed by offset, with consecutive offsets a minute apart."""
    return [(offset, at(offset), value) for offset, value in values_by_offset.items()]


def probs(**class_probs: float) -> list[float]:
    """Build a class probability vector from keywords like `p3=0.9`; other classes default to 0."""
    return [float(class_probs.get(f"p{label}", 0)) for label in range(N_CLASSES)]


def make_class_text(label: int, seed: int) -> str:
    rng = random.Random(seed)
    words = rng.sample(CLASS_WORDS[label], 3) + rng.choices(
        ["page", "copy", "the", "of"], k=3
    )
    return " ".join(rng.sample(words, len(words)))


def make_labelled_pages(n_pages: int, start_id: int = 0) -> list[tuple[str, int, str]]:
    """Build rows in the `PAGES` schema whose labels can be learned from the text."""
    labels = list(CLASS_WORDS)
    id_label_pairs = (
        (i, labels[i % len(labels)]) for i in range(start_id, start_id + n_pages)
    )
    return [
        (f"/pages/img_{i}.jpg", label, make_class_text(label, i))
        for i, label in id_label_pairs
    ]


def write_files(root: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def read_files(root: Path) -> dict[str, bytes]:
    return {
        str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*") if p.is_file()
    }


def make_file_rows(files: dict[str, bytes], root: str = "") -> list[tuple]:
    """Build file table rows with modification times five minutes apart."""
    indexed_files = enumerate(files.items())
    return [
        (f"{root}/{name}", at(5 * i), len(content), content)
        for i, (name, content) in indexed_files
    ]


_TEXT = pa.string()
_BYTES = pa.binary()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_FILE_COLUMNS = {
    "path": _TEXT,
    "modified_at": _TIME,
    "size_bytes": _LONG,
    "content": _BYTES,
}
_COLUMNS = {
    "doc_classes": {"label": _LONG, "category": _TEXT},
    "stop_words": {"word": _TEXT},
    "source_scans": {"scan_id": _LONG, "split": _TEXT, "image": _BYTES, "label": _INT}
    | {"category": _TEXT, "width": _INT, "height": _INT},
    "image_messages": {"msg_offset": _LONG, "sent_at": _TIME, "value": _BYTES},
    "raw_files": _FILE_COLUMNS,
    "gold_pages": {"image_path": _TEXT, "category": _TEXT, "label": _INT}
    | {"split": _TEXT, "ocr_text": _TEXT},
    "upload_files": _FILE_COLUMNS,
    "dropped_files": _FILE_COLUMNS,
    "archive_files": _FILE_COLUMNS,
    "agent_results": {"event_offset": _LONG, "archive_path": _TEXT}
    | {"stored": pa.bool_(), "sha256": _TEXT},
    "inbound_events": {"event_offset": _LONG, "sent_at": _TIME, "value": _BYTES},
    "page_scores": {
        "image_path": _TEXT,
        "model_name": _TEXT,
        "split": _TEXT,
        "label": _INT,
    }
    | {"probs": pa.list_(pa.float64()), "scored_at": _TIME},
}


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all standard tables. Omitted tables are empty, except for the two lookup tables."""
    lookup_tables = {
        "doc_classes": enumerate(CLASS_NAMES),
        "stop_words": zip(STOP_WORDS),
    }
    for name, columns in _COLUMNS.items():
        rows = [
            dict(zip(columns, row, strict=True))
            for row in (lookup_tables | tables).get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
