"""Content-addressed web archives that store deduplicated payloads separately from raw headers.

An archive is a folder with two Parquet tables and a manifest that is written last:

    payloads   address (the SHA-256 of the payload), payload; bucketed by address
    records    file, position, head, address, is_inline

A record's `head` is all its bytes before the payload: the WARC header and any HTTP header. Joining
the tables reconstructs every record byte for byte. Payloads are compared in full on write and
verified against their address on read. Writing shuffles payloads once; reading shuffles only those
shared by multiple records. See `warc_files` for WARC file I/O.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    first,
    lit,
    lpad,
    nullif,
    octet_length,
    pmod,
    raise_error,
    regexp_extract,
    replace,
    sha1,
    sha2,
    size,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
    when,
    xxhash64,
)

from pagemill.errors import MissingInputError, OutputExistsError
from pagemill.llm.documents import deduplicate_by_id
from pagemill.operators.relational import N_SALT_BUCKETS, with_group_aggregates
from pagemill.runtime import checkpoint
from pagemill.sources import storage

# Placeholder date for records with an unknown capture time.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = b"\r\n\r\n"

_RECORDS_DDL = (
    "file string, position long, head binary, address binary, is_inline boolean"
)
_PAYLOADS_DDL = "address binary, payload binary"

# The base32 alphabets used by `conv` and RFC 4648, respectively.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame, location: str, date: str = UNKNOWN_DATE, collection: str = "pages"
) -> None:
    """Write a new archive with a WARC record for each row of `page_id, url, html`.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads, the
    lowest id becomes a response record and the rest become revisit records. The record id is
    `urn:pagemill:{collection}:{page_id}`, and `position` is the page id. Null URLs become
    `about:blank`, and line breaks in URLs are percent-encoded. Null and duplicate ids are handled as
    in `deduplicate_by_id`. Empty input produces an empty archive.
    """
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    url = replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    captures = deduplicate_by_id(pages, "page_id").select(
        col("page_id").cast("long"),
        url.alias("url"),
        _binary_or_empty(col("html")).alias("payload"),
    )
    metadata = captures.select(
        "page_id",
        "url",
        _address(col("payload")).alias("address"),
        concat(lit("sha1:"), sha1_base32(col("payload"))).alias("digest"),
        octet_length("payload").alias("n_bytes"),
    )
    metadata = with_group_aggregates(
        checkpoint(metadata),
        ["address"],
        "page_id",
        first=F.min(struct("page_id", "url")),
    )
    is_first = col("page_id") == col("first.page_id")
    headers = metadata.select(
        lit(None).cast("string").alias("file"),
        col("page_id").alias("position"),
        _build_page_head(is_first, date, collection).cast("binary").alias("head"),
        "address",
        is_first.alias("is_inline"),
    )
    _write_archive(headers, captures.select("payload"), location)


def archive_records(records: DataFrame, location: str) -> None:
    """Write a new archive from `file, position, head, payload` rows, as in `read_warc_files`.

    Duplicate rows are kept. A null head or payload is stored as empty. `records` is read twice.
    """
    payload = _binary_or_empty(col("payload"))
    headers = records.select(
        col("file").cast("string"),
        col("position").cast("long"),
        _binary_or_empty(col("head")).alias("head"),
        _address(payload).alias("address"),
        lit(True).alias("is_inline"),
    )
    _write_archive(headers, records.select(payload.alias("payload")), location)


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Return `file, position`, the raw `record` bytes and the `payload` of each record.

    For revisit records written by `archive_pages`, `payload` is the referenced payload. The job
    fails if a payload is missing or does not match its address.
    """
    if not storage.exists(spark, f"{location}/manifest.json"):
        raise MissingInputError(f"there is no finished archive at {location}")
    manifest = storage.read_json(spark, f"{location}/manifest.json")
    headers = spark.read.schema(_RECORDS_DDL).parquet(
        f"{location}/{manifest['records']}"
    )
    with _temporary_external_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({_PAYLOADS_DDL}) USING parquet CLUSTERED BY (address) "
            f"INTO {manifest['n_buckets']:d} BUCKETS LOCATION :folder",
            {"folder": _qualify_path(spark, f"{location}/{manifest['payloads']}")},
        )
        joined = _join_payloads(headers, spark.table(table).hint("merge"))
    error_msg = concat(
        lit("the archive lacks the payload with SHA-256 "), F.hex("address")
    )
    hash_matches = _address(col("payload")) == col("address")
    verified = joined.withColumn(
        "payload", when(hash_matches, col("payload")).otherwise(raise_error(error_msg))
    )
    body = when(col("is_inline"), col("payload")).otherwise(lit(b""))
    record = concat("head", body, lit(RECORD_END))
    return verified.select("file", "position", record.alias("record"), "payload")


def warc_header(record: Column) -> Column:
    """Extract the WARC header from a record's bytes as a string."""
    return substring_index(record.cast("string"), "\r\n\r\n", 1)


def header_field(header: Column, name: str) -> Column:
    """Return the value of a `warc_header` field, or null if it is missing or empty."""
    value = regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by `archive_pages`."""
    return regexp_extract(record_id, r"^<urn:pagemill:.*:(-?\d+)>$", 1).try_cast("long")


def sha1_base32(payload: Column) -> Column:
    """Return the base32-encoded SHA-1 digest used in WARC headers."""
    digest = sha1(payload)
    groups = (
        conv(substring(digest, 1 + offset, 10), 16, 32) for offset in range(0, 40, 10)
    )
    return translate(
        concat(*(lpad(group, 8, "0") for group in groups)), *_BASE32_DIGITS
    )


def _binary_or_empty(value: Column) -> Column:
    return coalesce(value.cast("binary"), lit(b""))


def _address(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _build_page_head(is_first: Column, date: str, collection: str) -> Column:
    def build_record_id(id_col: str) -> Column:
        return concat(lit(f"<urn:pagemill:{collection}:"), id_col, lit(">"))

    def build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
        """Build a header block, omitting fields with null values."""
        lines = (concat(lit(f"{name}: "), lit(value)) for name, value in fields.items())
        return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))

    http = build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("n_bytes")},
    )
    body_bytes = when(is_first, col("n_bytes")).otherwise(0)
    warc = build_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_first, "response").otherwise("revisit"),
            "WARC-Record-ID": build_record_id("page_id"),
            "WARC-Date": date,
            "WARC-Target-URI": col("url"),
            "WARC-Payload-Digest": col("digest"),
            "WARC-Profile": when(~is_first, REVISIT_PROFILE),
            "WARC-Refers-To": when(~is_first, build_record_id("first.page_id")),
            "WARC-Refers-To-Target-URI": when(~is_first, col("first.url")),
            "WARC-Refers-To-Date": when(~is_first, date),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": octet_length(http) + body_bytes,
        },
    )
    return concat(warc, http)


def _write_archive(headers: DataFrame, payloads: DataFrame, location: str) -> None:
    """Write the archive using per-attempt table paths, so a failed write cannot block a retry."""
    spark = headers.sparkSession
    attempt_id = uuid.uuid4().hex
    if storage.exists(spark, f"{location}/manifest.json"):
        raise OutputExistsError(f"there is an archive at {location} already")
    manifest = {
        "records": f"records-{attempt_id}",
        "payloads": f"payloads-{attempt_id}",
        # Align buckets one-to-one with the partitions of the deduplication shuffle.
        "n_buckets": int(spark.conf.get("spark.sql.shuffle.partitions")),
    }
    variants = payloads.groupBy(_address(col("payload")).alias("address"))
    variants = variants.agg(collect_set("payload").alias("variants"))
    error_msg = concat(lit("different payloads have the SHA-256 "), F.hex("address"))
    payload = when(size("variants") == 1, col("variants")[0]).otherwise(
        raise_error(error_msg)
    )
    with _temporary_external_table(spark) as table:
        writer = variants.select("address", payload.alias("payload")).write
        writer.bucketBy(manifest["n_buckets"], "address").saveAsTable(
            table,
            format="parquet",
            compression="zstd",
            path=_qualify_path(spark, f"{location}/{manifest['payloads']}"),
        )
    headers.write.parquet(f"{location}/{manifest['records']}", compression="zstd")
    storage.commit_json(spark, f"{location}/manifest.json", manifest)


def _join_payloads(headers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join records to payloads: a bucketed join for unique ones, a salted join for shared ones."""
    salt = pmod(xxhash64("file", "position", "head"), lit(N_SALT_BUCKETS))
    salted = headers.withColumn("salt", salt)
    references = salted.groupBy("address").agg(
        count("*").alias("n_records"),
        collect_set("salt").alias("salts"),
        first(struct(*headers.columns)).alias("sole"),
    )
    unique = references.filter("n_records = 1").join(payloads, "address", "left")
    shared = references.filter("n_records > 1").join(payloads, "address", "left")
    replicated = shared.select(
        "address", explode("salts").alias("salt"), "payload"
    ).hint("merge")
    shared_records = salted.join(replicated, ["address", "salt"]).drop("salt")
    return unique.select("sole.*", "payload").unionByName(shared_records)


def _qualify_path(spark: SparkSession, location: str) -> str:
    """Fully qualify a path so the catalog does not resolve it against the warehouse directory."""
    return "".join(storage.qualify(spark, location))


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark tracks bucketing only in its catalog.

    The table is dropped on exit. Its files remain, and DataFrames created from it stay valid.
    """
    name = f"pagemill_payloads_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
