"""Exact ranks and medians within groups of any size.

A window partitioned by a key sorts each group in one task. To avoid that, each group is first
range-partitioned into ordered slices. Rows are numbered within their slice, then a small table of
cumulative slice sizes provides the offsets that convert those numbers to positions in the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, rank, spark_partition_id

from foldsmith.functions.names import quoted
from foldsmith.session import checkpoint_frame

SLICE, SIZE = "_slice", "_size"


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    # Range bounds are sampled and could differ on a retry; checkpoint to keep them stable.
    partitioned = df.repartitionByRange(*keys, *order)
    return checkpoint_frame(partitioned.withColumn(SLICE, spark_partition_id()))


def slice_sizes(
    sliced: DataFrame, keys: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Compute the ``SIZE`` of each slice of each group."""
    return sliced.groupBy(*map(quoted, keys), SLICE).agg(F.sum(lit(weight)).alias(SIZE))


def slice_offsets(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_offset`` to :func:`slice_sizes`: the total size of the group's preceding slices."""
    running_window = Window.partitionBy(*map(quoted, keys)).orderBy(SLICE)
    return sizes.withColumn("_offset", F.sum(SIZE).over(running_window) - col(SIZE))


def number_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    *,
    start: int = 0,
    ties_share: bool = False,
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Add each row's position in its group, given a ``SLICE`` column that increases with ``order``.

    Pass the slice ``offsets`` if they have already been computed.
    """
    if offsets is None:
        offsets = slice_offsets(slice_sizes(sliced, keys), keys)
    rank_expr = rank() if ties_share else F.row_number()
    slice_position = rank_expr.over(
        Window.partitionBy(*map(quoted, keys), SLICE).orderBy(*order)
    )
    return (
        sliced.withColumn("_in_slice", slice_position)
        .join(offsets.where("_offset > 0"), [*keys, SLICE], "left")
        .withColumn(name, expr(f"nvl(_offset, 0L) + _in_slice + {start - 1}L"))
        .drop(SLICE, SIZE, "_offset", "_in_slice")
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str,
    *,
    start: int = 0,
    ties_share: bool = False,
) -> DataFrame:
    """Add the column ``name``: each row's position by ``order`` within its ``keys`` group.

    The result equals ``row_number``, or ``rank`` with ``ties_share``, counted from ``start``.
    Keys must not be null. Without keys the whole table is one group.
    """
    sliced = _range_partition(df, keys, order)
    return number_slices(sliced, keys, order, name, start=start, ties_share=ties_share)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    weight: Column,
    name: str,
) -> DataFrame:
    """Add the column ``name``: the inclusive cumulative sum of ``weight`` within each group."""
    sliced = _range_partition(df, keys, order)
    slice_cumsum = F.sum(weight).over(Window.partitionBy(*keys, SLICE).orderBy(*order))
    return (
        sliced.join(
            slice_offsets(slice_sizes(sliced, keys, weight), keys), [*keys, SLICE]
        )
        .withColumn(name, col("_offset") + slice_cumsum)
        .drop(SLICE, SIZE, "_offset")
    )


def exact_median(
    counts: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute the median of each group from its distinct values and their ``count``.

    Only the one or two slices that contain a group's middle rows are sorted.
    """
    sliced = _range_partition(counts, keys, [col(value)])
    total = F.sum(SIZE).over(Window.partitionBy(*keys))
    middle_slices = (
        slice_offsets(slice_sizes(sliced, keys, col("count")), keys)
        .withColumn("_total", total)
        .selectExpr("*", "(_total - 1) div 2 AS _lower", "_total div 2 AS _upper")
        .where(f"_offset <= _upper AND _offset + {SIZE} > _lower")
    )
    running_window = Window.partitionBy(*keys, SLICE).orderBy(value)
    return (
        sliced.join(middle_slices, [*keys, SLICE])
        .withColumn("_end", col("_offset") + F.sum("count").over(running_window))
        .where("_end - count <= _upper AND _end > _lower")
        .groupBy(*keys)
        .agg((F.min(value) / 2 + F.max(value) / 2).alias(name))
    )


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Spark prunes rows before the shuffle, limiting skew."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")
