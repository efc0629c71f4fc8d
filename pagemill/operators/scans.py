"""Convert labelled scans to image messages: profile, assign ids, normalise and check sizes."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    octet_length,
    sort_array,
    when,
    zeroifnull,
)

from pagemill.functions import images
from pagemill.functions.wire import (
    MAX_MESSAGE_BYTES,
    MAX_PAYLOAD_BYTES,
    encode_image_message,
)
from pagemill.operators.ordering import with_position
from pagemill.operators.relational import (
    JOIN_ROW_BYTES,
    MAX_PARTIAL_TOP_K,
    plan_broadcast_batches,
    with_join_hint,
    top_per_group,
    with_column_once,
)
from pagemill.runtime import ensure_parallelism, work_folder
from pagemill.sources.dataset import PART
from pagemill.sources.tables import write_table


def split_profile(scans: DataFrame) -> DataFrame:
    """Return the image count, class count and sorted distinct labels per split."""
    per_split = scans.groupBy("split").agg(
        count("*").alias("n_images"), sort_array(collect_set("label")).alias("labels")
    )
    n_classes = F.size("labels").cast("bigint").alias("n_classes")
    return per_split.select("split", "n_images", n_classes, "labels")


def assign_image_ids(scans: DataFrame, cap: int | None = None) -> DataFrame:
    """Add `image_id`, the zero-based row number by `scan_id` within each split.

    With a `cap` other than None or 0, only ids below it are kept. This sorts the rows, so drop the
    image column first.
    """
    if cap and cap <= MAX_PARTIAL_TOP_K:
        top_k = top_per_group(scans, ["split"], ["scan_id"], cap)
        return top_k.withColumn("image_id", (col("position") - 1).cast("bigint")).drop(
            "position"
        )
    numbered = with_position(scans, ["split"], ["scan_id"], "image_id")
    return numbered.filter(col("image_id") < cap) if cap else numbered


def fits_payload(image: Column, max_bytes: int = MAX_PAYLOAD_BYTES) -> Column:
    """Return whether an image is within the payload size limit (inclusive)."""
    return octet_length(image) <= max_bytes


def ingest_audit(scans: DataFrame, max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """Dry-run the size check on the raw scans, returning counts per split and a 'total' row."""
    size = zeroifnull(octet_length("image"))
    is_invalid = col("label").isNull() | (size == 0)
    is_sendable = ~is_invalid & fits_payload(col("image"), max_bytes)
    per_split = scans.groupBy("split").agg(
        count("*").alias("seen"),
        count_if(is_sendable).alias("sent"),
        count_if(~is_sendable).alias("skipped"),
        count_if(is_invalid).alias("failed"),
        count_if(~is_invalid & ~is_sendable).alias("oversize"),
        zeroifnull(F.sum(when(is_sendable, size))).alias("sent_bytes"),
    )
    totals = (zeroifnull(F.sum(name)).alias(name) for name in per_split.columns[1:])
    return per_split.union(per_split.agg(lit("total").alias("split"), *totals))


def decode_images(scans: DataFrame) -> DataFrame:
    """Decode each scan and compare its actual and declared dimensions. Corrupt scans are kept."""
    images.register(scans.sparkSession)
    decoded = with_column_once(
        scans, "real", images.validated_image_header(col("image"))
    )
    is_valid = col("real").isNotNull()
    same_width = col("real.width").eqNullSafe(col("width"))
    same_height = col("real.height").eqNullSafe(col("height"))
    return decoded.select(
        "scan_id",
        is_valid.alias("sound"),
        "real.format",
        "real.mode",
        col("real.width").alias("real_width"),
        col("real.height").alias("real_height"),
        when(is_valid, same_width & same_height).alias("size_matches"),
    )


def normalize_images(
    df: DataFrame,
    image_col: str = "image",
    max_side: int = images.MAX_SIDE,
    quality: int = images.JPEG_QUALITY,
) -> DataFrame:
    """Convert images to RGB JPEGs within `max_side`, adding `jpeg`, `out_width` and `out_height`.

    `outcome` is 'ok', 'broken', or 'too_thin' if a side is scaled to zero pixels; the other three
    columns are null unless it is 'ok'. Each image is decoded once.
    """
    images.register(df.sparkSession)
    width, height = images.fit_dimensions(
        col("_real.width"), col("_real.height"), max_side
    )
    has_area = (width > 0) & (height > 0)
    with_header = with_column_once(df, "_real", images.image_header(col(image_col)))
    jpeg = when(has_area, images.to_jpeg(col(image_col), width, height, quality))
    is_converted = col("jpeg").isNotNull()
    too_thin = when(~has_area, images.is_valid_image(col(image_col)))
    return with_column_once(with_header, "jpeg", jpeg).select(
        *df.columns,
        when(is_converted, "ok")
        .when(too_thin, "too_thin")
        .otherwise("broken")
        .alias("outcome"),
        when(is_converted, width).alias("out_width"),
        when(is_converted, height).alias("out_height"),
        "jpeg",
    )


def prepare_messages(
    scans: DataFrame,
    cap: int | None = None,
    max_payload_bytes: int = MAX_PAYLOAD_BYTES,
    max_message_bytes: int = MAX_MESSAGE_BYTES,
) -> list[DataFrame]:
    """Return each scan's `scan_id, split, image_id, outcome` and, if sendable, message `value`.

    `outcome` is 'no_label', 'bad_image', 'too_large' or 'sent'. Skipped scans still consume an id.
    Messages contain the declared dimensions, not those of the resized image.

    Rows are returned in batches of whole files, sized so their ids fit in one broadcast. Each image
    is therefore read once and never shuffled. Scans without the `PART` column count as one file.
    """
    return [
        _build_messages(batch, ids, bool(cap), max_payload_bytes, max_message_bytes)
        for batch, ids in _iter_batches_with_ids(scans, cap)
    ]


def _iter_batches_with_ids(
    scans: DataFrame, cap: int | None
) -> Iterator[tuple[DataFrame, DataFrame]]:
    if PART not in scans.columns:
        scans = scans.withColumn(PART, lit(0))
    ids = assign_image_ids(scans.select("split", "scan_id", PART), cap).drop("split")
    part_sizes = (ids if cap else scans).groupBy(PART).agg(count("*") * JOIN_ROW_BYTES)
    id_bytes = dict(part_sizes.collect()) or {0: 0}
    batches = plan_broadcast_batches(id_bytes)
    if batches[1:]:
        # Write ids sorted by part so min/max statistics let each batch skip the others' data.
        sorted_ids = ids.orderBy(PART, "scan_id")
        ids = write_table(sorted_ids, work_folder(scans.sparkSession, "image-ids"))
    for parts in batches:
        in_batch = col(PART).between(parts[0], parts[-1])
        n_bytes = sum(map(id_bytes.get, parts))
        yield scans.filter(in_batch), with_join_hint(
            ids.filter(in_batch).drop(PART), n_bytes
        )


def _build_messages(
    scans: DataFrame,
    ids: DataFrame,
    has_cap: bool,
    max_payload_bytes: int,
    max_message_bytes: int,
) -> DataFrame:
    has_label = col("label").isNotNull()
    prepared = ensure_parallelism(scans).withColumn(
        "image", when(has_label, col("image"))
    )
    # A capped run joins first to decode only the selected scans. A full run resizes images before
    # the join, which has to shuffle them if a single file's ids exceed the broadcast limit.
    if has_cap:
        normalized = normalize_images(prepared.join(ids, "scan_id"))
    else:
        normalized = normalize_images(prepared).join(ids, "scan_id")

    fields = ("image_id", "split", "label", "category", "width", "height", "jpeg")
    encoded = with_column_once(
        normalized, "value", encode_image_message(*map(col, fields))
    )
    within_limits = fits_payload(col("jpeg"), max_payload_bytes) & (
        octet_length("value") <= max_message_bytes
    )
    outcome = (
        when(~has_label, "no_label")
        .when(col("jpeg").isNull(), "bad_image")
        .when(~within_limits, "too_large")
        .otherwise("sent")
    )
    value = when(within_limits, col("value")).alias("value")
    return encoded.select(
        "scan_id", "split", "image_id", outcome.alias("outcome"), value
    )
