"""Column expression helpers shared across jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    sha2,
    try_divide,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def sha256(content: Column) -> Column:
    """Return the SHA-256 hash of `content` as lowercase hex."""
    return sha2(content, 256)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def product_difference(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute `a * b - c * d` exactly for four counts, using decimals to avoid 64-bit overflow."""
    dtype = "decimal(18, 0)"
    return a.cast(dtype) * b.cast(dtype) - c.cast(dtype) * d.cast(dtype)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
