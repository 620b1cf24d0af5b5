"""Distributed prefix sums that avoid processing all rows of a key in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.folders import materialize
from changefold.session import parallelism


def with_prefix_sum(
    df: DataFrame, value: Column, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the exclusive prefix sum of ``value`` over all rows, ordered by ``order_by``."""
    sliced = materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )
    return _prefix_sum_by_slice(
        sliced.withColumn("_key", F.lit(0)), value, order_by, output_col
    )


def with_random_order_prefix_sum(
    df: DataFrame, key_col: str, value: Column, id_col: str, seed: int, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the exclusive prefix sum of ``value`` within each ``key_col`` group, in random order.

    The order depends only on ``seed`` and ``id_col``, not on how the rows are partitioned.
    """
    sort_key = F.xxhash64(id_col, F.lit(seed))
    slice_bits = parallelism(df.sparkSession).bit_length() + 1
    sliced = df.withColumns(
        {"_key": F.col(key_col), "_slice": F.shiftright(sort_key, 64 - slice_bits)}
    )
    return _prefix_sum_by_slice(sliced, value, [sort_key, F.col(id_col)], output_col)


def _prefix_sum_by_slice(
    sliced: DataFrame, value: Column, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Compute prefix sums per ``_slice`` (a contiguous range within a ``_key``), offset by earlier slices' totals."""
    preceding_rows = (Window.unboundedPreceding, -1)
    slice_window = (
        Window.partitionBy("_part._key")
        .orderBy("_part._slice")
        .rowsBetween(*preceding_rows)
    )
    row_window = (
        Window.partitionBy("_part").orderBy(*order_by).rowsBetween(*preceding_rows)
    )
    keyed = sliced.withColumn("_part", F.struct("_key", "_slice"))
    slice_totals = keyed.groupBy("_part").agg(F.sum(value).alias("_sum"))
    offsets = slice_totals.select(
        "_part", F.zeroifnull(F.sum("_sum").over(slice_window)).alias("_base")
    )
    result = keyed.join(offsets, "_part").withColumn(
        output_col, F.col("_base") + F.zeroifnull(F.sum(value).over(row_window))
    )
    return result.drop("_key", "_slice", "_part", "_base")
