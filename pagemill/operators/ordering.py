"""Row numbers, running totals and lag values over groups of any size.

A standard window sends a whole group to one task. Here rows are range-partitioned into slices that
are processed independently, then each slice is joined to a one-row aggregate of preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from pagemill.runtime import checkpoint

_SLICE_KEY = ["_group", "_slice"]


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a cumulative sum per group for each of `values`, including the current row.

    `order_by` must be unique within a group. `df` is computed twice, once to find slice bounds.
    """
    sliced = _assign_slices(df, group_by, order_by)
    slice_totals = sliced.groupBy(*_SLICE_KEY).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = slice_totals.select(
        *_SLICE_KEY,
        *(
            F.sum(name).over(_preceding_slices_window()).alias(f"_before_{name}")
            for name in values
        ),
    )
    window = _within_slice_window(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sliced.join(offsets, _SLICE_KEY).select(
        *df.columns,
        *(
            (zeroifnull(f"_before_{name}") + F.sum(value).over(window)).alias(name)
            for name, value in values.items()
        ),
    )


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add column `name` with the zero-based row number within each group."""
    numbered = running_totals(df, group_by, order_by, **{name: lit(1)})
    return numbered.withColumn(name, col(name) - 1)


def with_previous(
    df: DataFrame, group_by: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add column `name` with the lag of `value_col` per sorted group, null for the first row."""
    sliced = _assign_slices(df, group_by, [value_col])
    slice_max = sliced.groupBy(*_SLICE_KEY).agg(F.max(value_col).alias("_highest"))
    prev_max = slice_max.select(
        *_SLICE_KEY, F.max("_highest").over(_preceding_slices_window()).alias("_last")
    )
    previous = coalesce(
        lag(value_col).over(_within_slice_window([value_col])), col("_last")
    )
    return sliced.join(prev_max, _SLICE_KEY).select(*df.columns, previous.alias(name))


def split_in_half(df: DataFrame, order_by: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` by a unique column into the lower half (rounded down) and the remaining rows."""
    positions = with_position(df.select(order_by), [], [order_by], "_position")
    midpoint = positions.filter(col("_position") == df.count() // 2).first()
    is_lower = lit(False) if midpoint is None else col(order_by) < midpoint[order_by]
    return df.filter(is_lower), df.filter(~is_lower)


def _assign_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows into slices, checkpointing so sampled bounds stay stable on reuse."""
    partitioned = df.repartitionByRange(*group_by, *order_by)
    group = struct(*group_by) if group_by else lit(0)
    return checkpoint(
        partitioned.withColumns({"_group": group, "_slice": spark_partition_id()})
    )


def _within_slice_window(order_by: Sequence[Column | str]) -> WindowSpec:
    return Window.partitionBy(*_SLICE_KEY).orderBy(*order_by)


def _preceding_slices_window() -> WindowSpec:
    return (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
