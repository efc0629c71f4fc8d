"""Operators for uploaded files and their inbound notification events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    nullif,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from pagemill.functions import wire
from pagemill.functions.common import sha256
from pagemill.functions.paths import (
    file_name,
    is_accepted_upload,
    resolve_path,
    strip_prefix,
)
from pagemill.operators.relational import lookup_distinct_keys, with_column_once
from pagemill.runtime import checkpoint
from pagemill.sources.file_stores import FileStore


def accepted_uploads(files: DataFrame) -> DataFrame:
    """Filter to files with a JPEG or PNG extension."""
    return files.filter(is_accepted_upload(col("path")))


def uploaded_images(landing_zone: FileStore) -> DataFrame:
    """Read accepted uploads with their content, without opening any other files."""
    return landing_zone.files(is_accepted_upload(col("path")))


def build_upload_events(files: DataFrame, intake_root: str) -> DataFrame:
    """Build an event `value` for each accepted upload, with its path relative to `intake_root`."""
    relative_path = strip_prefix(col("path"), intake_root.rstrip("/") + "/")
    return accepted_uploads(files).select(
        wire.encode_inbound_event(relative_path).alias("value")
    )


def decode_events(events: DataFrame) -> DataFrame:
    """Parse batch or streaming events into `offset, sent_at, file_path, status`.

    `file_path` is null for malformed events: anything but a JSON object with a non-empty path.
    """
    parsed = with_column_once(
        events, "e", wire.parse_message(col("value"), wire.INBOUND_EVENT_SCHEMA)
    )
    file_path = nullif(col("e.file_path"), lit("")).alias("file_path")
    return parsed.select("offset", "sent_at", file_path, "e.status")


def event_targets(events: DataFrame, intake_root: str) -> DataFrame:
    """Return each event's `offset`, `sent_at` and absolute `target` path (null if malformed)."""
    target = resolve_path(col("file_path"), intake_root).alias("target")
    return decode_events(events).select("offset", "sent_at", target)


def resolve_events(targets: DataFrame, uploads: FileStore) -> DataFrame:
    """Classify events as 'malformed', 'missing' or 'found', with file size and SHA-256 if found."""

    def attach_file_metadata(files: DataFrame) -> DataFrame:
        return uploads.attach_content(
            files,
            "target",
            "file",
            lambda content: struct(
                octet_length(content).cast("bigint").alias("size_bytes"),
                sha256(content).alias("sha256"),
            ),
        )

    target = col("target")
    outcome = when(target.isNull(), "malformed").when(col("found"), "found")
    return lookup_distinct_keys(
        checkpoint(targets), "target", "offset", attach_file_metadata
    ).select(
        "offset",
        outcome.otherwise("missing").alias("outcome"),
        "target",
        file_name(target).alias("file_name"),
        "file.*",
    )


def reconcile(listing: DataFrame, targets: DataFrame) -> DataFrame:
    """Reconcile uploads with events, returning each path's state, event count and offset range."""
    event_stats = (
        targets.dropna(subset="target")
        .groupBy(col("target").alias("path"))
        .agg(
            count("*").alias("n_events"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
    )
    n_events = zeroifnull("n_events")
    state = (
        when(col("uploaded").isNull(), "file_missing")
        .when(~is_accepted_upload(col("path")), "wrong_type")
        .when(n_events == 0, "unannounced")
        .when(n_events > 1, "repeated")
        .otherwise("ok")
    )
    joined = listing.select("path", lit(True).alias("uploaded")).join(
        event_stats, "path", "full"
    )
    return joined.select(
        "path",
        state.alias("state"),
        n_events.alias("n_events"),
        "first_offset",
        "last_offset",
    )
