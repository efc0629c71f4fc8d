"""Small edge-case versions of the standard tables. The data is synthetic and deliberately corrupt."""

import hashlib
import math

from pagemill.plans.warehouse import ARCHIVE_ROOT, INTAKE_ROOT, RAW_ZONE_ROOT, STORE_URI
from pagemill.taxonomy import CLASS_NAMES, SPLITS
from tests.builders import (
    PALETTE,
    RGBA,
    at,
    make_event,
    make_file_rows,
    jpeg,
    make_message,
    png,
    probs,
    make_labelled_pages,
)

INVOICE = jpeg(" Invoice total\ndue\r\n\nremit café\n\f")
LETTER = png(text="Dear sir,\nregards sincerely \U0001d400\U0001d401\f")
BLANK = jpeg(" \xa0\n\f")
TRUNCATED_INVOICE = INVOICE[:-9]


def make_tables() -> dict[str, list[tuple]]:
    return {
        "source_scans": _make_scans(),
        "image_messages": _make_messages(),
        "raw_files": _make_raw_files(),
        "gold_pages": _make_gold_pages(),
        "upload_files": _make_uploads(),
        "dropped_files": _make_dropped_files(),
        "archive_files": _make_archive_files(),
        "agent_results": _make_agent_results(),
        "inbound_events": _make_events(),
        "page_scores": _make_scores(),
    }


def _make_scans() -> list[tuple]:
    palette_png = png(
        3, 5, colour=PALETTE, pixel=b"\0", extra=[(b"PLTE", b"\x10\x20\x30")]
    )
    return [
        (90, "train", png(1062, 800), 11, "invoice", 800, 1062),
        (7, "train", jpeg(channels=1), 11, "INVOICE", 8, 8),
        (2**40, "train", jpeg(), 9, "News Article", None, None),
        (8, "train", png(1, 4000), 11, "invoice", 1, 4000),
        (9, "train", None, 0, "letter", 5, 5),
        (10, "train", b"", 0, "letter", 5, 5),
        (11, "train", b"x" * 4000, 0, "letter", 5, 5),
        (12, "train", b"x" * 4001, 16, "other", 5, 5),
        (13, "train", png(), None, None, 2, 2),
        (-3, "test", palette_png, -1, "unlabelled", 3, 5),
        (20, "test", png(colour=RGBA, pixel=b"\1\2\3\xff"), 14, "résumé", 2, 2),
        (21, "test", png(9, 1, depth=1), 15, None, 9, 1),
        (22, "test", png(), 15, "memo", 2, 2),
        (30, "validation", TRUNCATED_INVOICE, None, "memo", 8, 8),
    ]


def _make_messages() -> list[tuple]:
    labelled_messages = [
        make_message(
            100 + i,
            jpeg(text),
            split=SPLITS[i % 4 == 0],
            label=label,
            category=f"c{label}",
        )
        for i, (_, label, text) in enumerate(make_labelled_pages(24))
    ]
    values = [
        make_message(1, INVOICE, label=11, category="invoice"),
        make_message(2, LETTER, label=0, category="Letter", scanner={"id": 99}),
        make_message(3, BLANK, width=None, height=2.5),
        make_message(3, TRUNCATED_INVOICE, label=9, category="News Article"),
        make_message(3, bytes(range(256)), width=2**40, height=...),
        make_message(2**63 - 1, b"", split="test", label=16, category="_other"),
        make_message(0, jpeg(), split="test"),
        *(make_message(7, jpeg(f"scan {i}")) for i in range(20)),
        *labelled_messages,
        *(
            None,
            b"",
            b"null",
            b"[]",
            b"\xff{",
            make_message() + b"x",
            make_message(1, INVOICE)[:-2],
        ),
        *(make_message(bad_id) for bad_id in (-1, 2.0, "3", 2**63, None, ...)),
        *(make_message(split=split) for split in ("Train", " test", 1)),
        *(make_message(label=label) for label in (-1, 2**31, True)),
        *(
            make_message(category=category)
            for category in ("", "../x", "memo\n", "é", 5)
        ),
        *(make_message(image_bytes=payload) for payload in ("€", 12, ...)),
    ]
    late_timestamps = {5: at(-3000), 12: at(-61)}
    return [
        (2**33 + 3 * i, late_timestamps.get(i, at(4 * i)), v)
        for i, v in enumerate(values)
    ][::-1]


def _make_raw_files() -> list[tuple]:
    files = {
        "train/invoice_class_11/img_1.jpg": INVOICE,
        "train/letter_class_0/img_2.jpg": jpeg("dear regards enclosed"),
        "train/memo_class_15/img_3.jpg": TRUNCATED_INVOICE,
        "train/memo_class_15/img_4.jpg": BLANK,
        "train/memo_class_15/img_5.jpg": b"",
        "test/invoice_class_11/img_1.jpg": jpeg("total due"),
        "test/News Article_class_009/box 1/img_007.jpg": LETTER,
        "test/moved/train/a_class_1_class_2/img_8.jpg": jpeg(),
        "val/memo_class_16/img_9.png": INVOICE,
        "validation/memo_class_99999999999/img_10.jpg": INVOICE,
        "validation/résumé_class_14/img_11.jpg": INVOICE,
        f"validation/form_class_1/img_{'9' * 19}.jpg": INVOICE,
        "train/_temporary/memo_class_15/img_12.jpg": INVOICE,
        "train/memo_class_15/.img_3.jpg.crc": b"crc",
        "unsorted/form_class_1": b"a file, not a folder",
        "notes/train": b"nor is this a split",
    }
    return make_file_rows(files, RAW_ZONE_ROOT)


def _make_gold_pages() -> list[tuple]:
    splits = ("train", "train", "train", "test", "validation")
    labelled_rows = [
        (STORE_URI + path, CLASS_NAMES[label], label, splits[i % 5], text)
        for i, (path, label, text) in enumerate(make_labelled_pages(75))
    ]
    edge_cases = [
        ("train/invoice_class_11/img_1.jpg", "", None, None, None),
        ("train/letter_class_0/img_2.jpg", "Letter", 0, "", "  an older text "),
        ("train/memo_class_15/img_3.jpg", "memo", 15, "train", ""),
        ("train/memo_class_15/img_4.jpg", "memo", 15, "train", "\u2003\x1c\x85\f"),
        ("train/memo_class_15/img_5.jpg", "memo", 15, "test", "\u2003"),
        ("gone/img_1.jpg", "memo", 15, "train", "\n"),
        ("gone/img_2.jpg", "invoice", 11, "train", "\u200b"),
        ("gone/img_3.jpg", "invoice", 11, "test", "the AND of"),
        ("gone/img_4.jpg", "other", 16, "validation", "total " * 60),
        ("gone/img_5.jpg", "form", 1, "test", "a class that was never taught"),
        (
            "gone/img_6.jpg",
            "invoice",
            11,
            "train",
            "E-mail INV_42 don't cafe\u0301s x² 中文 ﬁn",
        ),
        (
            "gone/img_7.jpg",
            "invoice",
            11,
            "train",
            "\U0001d400 \U0001d400\U0001d401 ＡＢ Счёт",
        ),
        ("gone/img_8.jpg", "", None, "validation", "dear regards"),
        ("gone/img_9.jpg", "email", 2, "a b+c/100%", "subject sent"),
    ]
    return labelled_rows + [
        (f"{STORE_URI}{RAW_ZONE_ROOT}/{name}", *rest) for name, *rest in edge_cases
    ]


def _make_uploads() -> list[tuple]:
    files = {
        "s1/scan.jpg": INVOICE,
        "s2/scan.jpg": jpeg("invoice due remit " + "é" * 300),
        "s2/Scan.JPG": INVOICE,
        "s3/it's 100%20 #1 [表].Png": LETTER,
        "s3/blank.jpeg": BLANK,
        "s3/cut.jpg": TRUNCATED_INVOICE,
        "s3/empty.png": b"",
        "s4/jpg": INVOICE,
        "s4/notes.jpg.txt": b"text",
        "s4/_unknown.jpg": jpeg("nothing known"),
    }
    return make_file_rows(files, f"{INTAKE_ROOT}/temp_uploads")


def _make_events() -> list[tuple]:
    repeated_event = make_event("temp_uploads/s1/scan.jpg")
    timed_events = [
        (5, make_event("temp_uploads/s2/scan.jpg", None)),
        *((minute, repeated_event) for minute in (10, -1, -1, -1.01, 10.01, 900)),
        (12, make_event(f"{INTAKE_ROOT}/temp_uploads/s2/Scan.JPG", "RETRY")),
        (1, None),
        (1, b"\xff\xfe{"),
        (16, make_event("temp_uploads/s3/it's 100%20 #1 [表].Png", 7)),
        (20, make_event("temp_uploads/s3/blank.jpeg")),
        (26, make_event("temp_uploads/s3/cut.jpg")),
        (-3000, make_event("temp_uploads/s4/jpg")),
        (46, make_event("temp_uploads/s4/_unknown.jpg")),
        *(
            (1, make_event(path))
            for path in ("temp_uploads\\s1\\scan.jpg", "../../etc/hostname")
        ),
        *((1, make_event(path)) for path in ("", None, 5)),
    ]
    return [
        (10 * i, at(minute), value) for i, (minute, value) in enumerate(timed_events)
    ][::-1]


def _make_dropped_files() -> list[tuple]:
    files = {
        "_DSC0001.jpg": INVOICE,
        ".sync/.b.png": LETTER,
        "day=2024-03-04/ [a]{1}%20#'.JPG": INVOICE,
        "folder.jpg/1/2/3/4/empty.jpeg": b"",
        "Thumbs.db": b"litter",
    }
    late_file = (f"{INTAKE_ROOT}/drop/a/_DSC0001.jpg", at(999), len(INVOICE), INVOICE)
    return [*make_file_rows(files, f"{INTAKE_ROOT}/drop"), late_file]


def _make_archive_files() -> list[tuple]:
    names = (
        "memo/intact",
        "memo/overwritten",
        "memo/unverified",
        "memo/Moved",
        "memo/.refused",
    )
    return make_file_rows(
        dict.fromkeys(names, b"a") | {"memo/emptied": b""}, ARCHIVE_ROOT
    )


def _make_agent_results() -> list[tuple]:
    correct_hash, wrong_hash = (
        hashlib.sha256(content).hexdigest() for content in (b"a", b"b")
    )
    rows = [
        ("memo/intact", True, correct_hash),
        ("memo/intact", True, wrong_hash),
        ("memo/overwritten", True, wrong_hash),
        ("memo/overwritten", True, correct_hash),
        ("memo/unverified", True, None),
        ("memo/unverified", True, correct_hash),
        ("memo/emptied", True, correct_hash),
        ("memo/moved", True, correct_hash),
        ("memo/.refused", False, correct_hash),
        ("memo/.refused", None, correct_hash),
        (None, True, correct_hash),
    ]
    return [(offset, *row) for offset, row in enumerate(rows)] * 2


def _make_scores() -> list[tuple]:
    def make_page_uri(name: str) -> str:
        return f"{STORE_URI}{RAW_ZONE_ROOT}/{name}"

    rows = []
    for i in range(60):
        for version in (1, 2, 3):
            label, label_prob = i % 4, (0.3, 0.5, 0.7, 0.9, 1.0)[(i + version) % 5]
            other_label = (label + 1 + i % 2) % 5
            class_probs = probs(
                **{f"p{label}": label_prob, f"p{other_label}": round(1 - label_prob, 1)}
            )
            if (i + version) % 7:
                uri = make_page_uri(f"gone/img_{i}.jpg")
                rows.append(
                    (
                        uri,
                        f"forest_v{version}",
                        SPLITS[i % 3],
                        label,
                        class_probs,
                        at(i),
                    )
                )
    edge_cases = [
        ("train/invoice_class_11/img_1.jpg", 11, probs(p11=0.12345), 2),
        ("test/invoice_class_11/img_1.jpg", None, probs(p11=1), 2),
        ("train/memo_class_15/img_5.jpg", 15, None, -3000),
        ("train/memo_class_15/.img_3.jpg.crc", 16, probs(), 3),
        ("odd/1", 1, probs(p1=math.nan), 4),
        ("odd/2", 1, [None] + probs(p1=1)[1:], 4),
        ("odd/3", 1, probs(p1=1.5), 4),
        ("odd/4", 1, probs(p1=1)[:15], 4),
        ("odd/5", 1, [], 4000),
    ]
    rows += [
        (make_page_uri(name), "forest_v3", "test", label, p, at(t))
        for name, label, p, t in edge_cases
    ]
    rows += [
        (make_page_uri(f"flat/{split}"), "flat", split, 3, [1 / 16] * 16, at(0))
        for split in SPLITS
    ]
    return rows + rows[3:4] * 80
