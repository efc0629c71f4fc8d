"""Tests for publishing scans and stored files as messages."""

import hashlib
import json
import logging
import struct
from collections import Counter

import pytest

from pagemill import schemas
from pagemill.jobs.publish import publish_dataset, replay_files
from pagemill.operators import relational
from pagemill.operators.scans import assign_image_ids, prepare_messages
from pagemill.plans import dataset, raw_zone
from pagemill.plans.warehouse import Warehouse
from pagemill.sources.dataset import scan_labeled_dataset
from pagemill.sources.topics import FolderTopic
from tests import odd_tables
from tests.builders import jpeg, png, read_table


def parse_image_size(image):
    """Return (width, height) from the header, or None if the start or end marker is missing."""
    if image and image.startswith(b"\x89PNG") and image.endswith(b"IEND\xaeB`\x82"):
        return struct.unpack(">II", image[16:24])
    if image and image.startswith(b"\xff\xd8") and image.endswith(b"\xff\xd9"):
        return struct.unpack_from(">HH", image, image.index(b"\xff\xc0\0") + 5)[::-1]
    return None


def downscale_size(size):
    scale = 1000.0 / max(size) if max(size) > 1000 else 1.0
    return tuple(int(side * scale) for side in size)


def expected_publication(data_dir):
    split_counts, rows = Counter(), []
    for scan in sorted(
        read_table(data_dir, "source_scans"), key=lambda scan: scan["scan_id"]
    ):
        size = parse_image_size(scan["image"])
        if scan["label"] is None:
            result = ("no_label", *[None] * 6)
        elif size is None or 0 in downscale_size(size):
            result = ("bad_image", *[None] * 6)
        else:
            metadata = (scan[name] for name in ("label", "category", "width", "height"))
            result = ("sent", *metadata, *downscale_size(size))
        rows.append(
            (scan["scan_id"], scan["split"], split_counts[scan["split"]], *result)
        )
        split_counts[scan["split"]] += 1
    return rows


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_publishing_matches_python_reference(spark, data_dir):
    published = dataset.publish_dataset_images(spark, data_dir).orderBy("scan_id")
    assert published.collect() == expected_publication(data_dir)


def test_decoded_and_normalised_sizes_match_headers(spark, data_dir):
    scans = {scan["scan_id"]: scan for scan in read_table(data_dir, "source_scans")}
    decoded = dataset.decode_images(spark, data_dir)
    rows = decoded.join(dataset.normalize_images(spark, data_dir), "scan_id").collect()
    assert len(rows) == len(scans)
    for row in rows:
        scan = scans[row.scan_id]
        size = parse_image_size(scan["image"])
        if size is None:
            assert row[1:] == (False, *[None] * 5, "broken", *[None] * 4)
            continue
        assert (row.real_width, row.real_height) == size
        assert row.size_matches is (size == (scan["width"], scan["height"]))
        assert row.outcome == ("too_thin" if 0 in downscale_size(size) else "ok")
        if row.outcome == "ok":
            assert (
                parse_image_size(row.jpeg)
                == (row.out_width, row.out_height)
                == downscale_size(size)
            )


@pytest.mark.parametrize("limit", ["max_payload_bytes", "max_message_bytes"])
def test_oversized_scan_leaves_gap_in_image_ids(frame, limit, monkeypatch):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    files = [png(), png(1000, 1000), png()]
    scans = frame(
        schemas.SCANS, [(i, "train", f, 1, "form", 2, 2) for i, f in enumerate(files)]
    )
    [batch] = prepare_messages(scans, **{limit: 5000})
    rows = batch.orderBy("image_id").collect()
    assert [row.outcome for row in rows] == ["sent", "too_large", "sent"]
    assert [row.value and json.loads(row.value)["id"] for row in rows] == [0, None, 2]


@pytest.mark.parametrize(
    ("cap", "kept"), [(None, 1500), (0, 1500), (3, 3), (1200, 1200)]
)
def test_cap_keeps_lowest_scan_ids(frame, cap, kept):
    scans = frame(
        "split string, scan_id bigint", [("train", 7 * i) for i in range(1500)][::-1]
    )
    numbered = assign_image_ids(scans, cap).select("image_id", "scan_id")
    assert sorted(numbered.collect()) == [(i, 7 * i) for i in range(kept)]


def test_skipped_scans_count_towards_cap_and_are_logged(
    spark, odd_dir, tmp_path, caplog
):
    topic = FolderTopic(spark, str(tmp_path))
    with caplog.at_level(logging.INFO, "pagemill"):
        publish_dataset(Warehouse(spark, odd_dir).scans(), topic, cap=2)
    messages = (json.loads(row.value) for row in topic.read().collect())
    assert sorted((m["split"], m["id"]) for m in messages) == [
        ("test", 0),
        ("test", 1),
        ("train", 0),
    ]
    assert "train: 1 scans sent, 1 skipped" in caplog.messages
    assert "total: 3 scans sent, 2 skipped" in caplog.messages


def test_split_is_derived_from_folder_name(spark, frame, tmp_path):
    for scan_id, split in enumerate(["train", "test"]):
        frame("scan_id bigint", [(scan_id,)]).write.parquet(str(tmp_path / split))
    scans = scan_labeled_dataset(spark, str(tmp_path)).select("scan_id", "split")
    assert sorted(scans.collect()) == [(0, "train"), (1, "test")]


def test_replay_preserves_content_and_counts_skipped_files(spark, odd_dir, tmp_path):
    def make_row(split, image_id, label, category, content):
        size = parse_image_size(content) or (None, None)
        return (
            split,
            image_id,
            label,
            category,
            *size,
            hashlib.sha256(content).hexdigest(),
        )

    assert set(raw_zone.replay_raw_zone(spark, odd_dir).collect()) == {
        make_row("train", 1, 11, "invoice", odd_tables.INVOICE),
        make_row("train", 2, 0, "letter", jpeg("dear regards enclosed")),
        make_row("train", 3, 15, "memo", odd_tables.TRUNCATED_INVOICE),
        make_row("train", 4, 15, "memo", odd_tables.BLANK),
        make_row("test", 1, 11, "invoice", jpeg("total due")),
        make_row("test", 7, 9, "news_article", odd_tables.LETTER),
        make_row("test", 8, 2, "a_class_1", jpeg()),
    }
    counts = replay_files(
        Warehouse(spark, odd_dir).raw_zone(), FolderTopic(spark, str(tmp_path))
    )
    assert counts == {"sent": 7, "left_out": 9}


def test_replay_of_empty_raw_zone_publishes_no_messages(spark, empty_dir):
    assert raw_zone.replay_raw_zone(spark, empty_dir).collect() == []
