import base64
import gzip
import hashlib
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from pagemill.errors import MissingInputError, OutputExistsError
from pagemill.llm import warc
from pagemill.llm.warc_files import read_warc_files, write_warc_files

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic pages and URLs; two of them attempt to inject a WARC header or record.
ROWS = [
    (5, "http://example.com/b", "<p>é</p>"),
    (-3, "http://example.com/a", "<p>é</p>"),
    (6, None, None),
    (7, "http://example.com/\r\nWARC-Type: forged", ""),
    (
        8,
        "http://example.com/ü",
        "x\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <urn:pagemill:pages:1>\r\n",
    ),
    (9, "http://example.com/long", "<br>" * 500_000),
    *((100 + n, f"http://example.com/{n}", "not found") for n in range(50)),
]


def parse_warc_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and len(fields) == len(lines)
    assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    return fields, rest[:-4].partition(b"\r\n\r\n")[2]


def make_third_party_record(record_type: str, content_type: str, block: bytes) -> bytes:
    """Build a WARC record with header formatting that a third-party tool might produce."""
    header = (
        f"WARC/1.0\r\nwarc-type:  {record_type}\r\ncontent-length: {len(block)}\r\n"
    )
    return (
        f"{header}Content-Type: {content_type}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def read_stored_payloads(archive_dir) -> list[bytes]:
    return pq.read_table(next(archive_dir.glob("payloads-*")))["payload"].to_pylist()


def test_archives_pages_as_response_and_revisit_records(
    spark, untidy, many_partitions, tmp_path
):
    warc.archive_pages(untidy(ROWS, PAGES_SCHEMA), str(tmp_path))
    payloads = {page_id: (html or "").encode() for page_id, _, html in ROWS}
    assert sorted(read_stored_payloads(tmp_path)) == sorted(set(payloads.values()))
    records = warc.read_archive(spark, str(tmp_path)).collect()
    assert sorted((row.position, row.payload) for row in records) == sorted(
        payloads.items()
    )
    for row in records:
        fields, body = parse_warc_record(row.record)
        first_page_id = min(
            page_id for page_id, payload in payloads.items() if payload == row.payload
        )
        digest = base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest}"
        assert (fields["WARC-Type"], fields.get("WARC-Refers-To"), body) == (
            ("response", None, row.payload)
            if row.position == first_page_id
            else ("revisit", f"<urn:pagemill:pages:{first_page_id}>", b"")
        )


def test_warc_records_round_trip_byte_for_byte(spark, tmp_path):
    body = bytes(range(256)) + b"\r\n\r\n"
    records = [
        make_third_party_record(
            "warcinfo", "application/warc-fields", b"software: made up\r\n\r\nmore"
        ),
        make_third_party_record(
            "response", "application/http", b"HTTP/1.0 200 OK\r\nA: \xff\r\n\r\n" + body
        ),
        make_third_party_record(
            "response", "application/http", b"HTTP/1.1 200 OK\nB: 2\n\n" + body
        ),
        make_third_party_record("metadata", "text/plain", b""),
    ]
    (tmp_path / "in/deep").mkdir(parents=True)
    (tmp_path / "in/a.warc").write_bytes(b"".join(records))
    (tmp_path / "in/deep/b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "in/empty.warc").touch()
    (tmp_path / "in/notes.txt").write_text("not an archive")
    warc.archive_records(
        read_warc_files(spark, f"{tmp_path}/in"), f"{tmp_path}/the archive"
    )
    assert len(read_stored_payloads(tmp_path / "the archive")) == 3
    restored_df = warc.read_archive(spark, f"{tmp_path}/the archive")
    assert sorted(row[:3] for row in restored_df.collect()) == [
        (name, *record)
        for name in ("a.warc", "deep/b.warc.gz")
        for record in enumerate(records)
    ]
    assert (
        sum(
            row.n_records
            for row in write_warc_files(restored_df, f"{tmp_path}/out").collect()
        )
        == 8
    )
    exported = read_warc_files(spark, f"{tmp_path}/out").collect()
    assert sorted(row.head + row.payload + b"\r\n\r\n" for row in exported) == sorted(
        records * 2
    )


def test_truncated_file_error_includes_record_and_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        (make_third_party_record("resource", "text/plain", b"text") * 2)[:-6]
    )
    with pytest.raises(PySparkException, match="record 1 of cut.warc"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_payload_hash_collision_raises(documents, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_address", lambda payload: payload.substr(1, 1))
    with pytest.raises(PySparkException, match="different payloads"):
        warc.archive_pages(
            documents([(1, "u", "ab"), (2, "u", "ac")], PAGES_SCHEMA), str(tmp_path)
        )


def test_detects_corrupt_payload(spark, documents, tmp_path):
    warc.archive_pages(documents(ROWS[:1], PAGES_SCHEMA), f"{tmp_path}/sound")
    # Corrupt the payload in a copy without .crc files, so file system checksums cannot detect it.
    shutil.copytree(
        tmp_path / "sound", tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc")
    )
    for part_file in tmp_path.glob("copy/payloads-*/part-*"):
        table = pq.read_table(part_file)
        corrupt_payloads = pa.array([b"changed"] * len(table), pa.binary())
        pq.write_table(table.set_column(1, "payload", corrupt_payloads), part_file)
    with pytest.raises(PySparkException, match="lacks the payload"):
        warc.read_archive(spark, f"{tmp_path}/copy").collect()


def test_read_archive_uses_bucketed_scans(spark, documents, many_partitions, tmp_path):
    warc.archive_pages(documents(ROWS, PAGES_SCHEMA), str(tmp_path))
    plan = (
        warc.read_archive(spark, str(tmp_path))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Bucketed: true") == 2
    assert not [
        table for table in spark.catalog.listTables() if "payloads" in table.name
    ]


def test_empty_archive_is_committed_and_not_overwritten(spark, documents, tmp_path):
    with pytest.raises(MissingInputError):
        warc.read_archive(spark, str(tmp_path))
    warc.archive_pages(documents([], PAGES_SCHEMA), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).collect() == []
    with pytest.raises(OutputExistsError):
        warc.archive_pages(documents([], PAGES_SCHEMA), str(tmp_path))
