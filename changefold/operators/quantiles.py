"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.operators.timeline import WindowFrame, RunningAggregate, Timeline


def compute_exact_percentiles(
    df: DataFrame,
    timeline: Timeline,
    percentiles: Mapping[str, int],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``n_rows`` and the named percentiles of the timeline's single order column, per timeline key.

    A percentile is the smallest value with at least that percentage of the group's rows at or below it.
    Spark's built-in exact percentile collects a group's values in one task; this uses cumulative counts instead.
    ``extra_aggs`` may aggregate the value column and ``frequency``, the number of rows with that value.
    """
    (value_col,) = timeline.order
    frequency = F.col("frequency")
    cumulative_counts = timeline.scan(
        df.groupBy(*timeline.keys, value_col).agg(F.count("*").alias("frequency")),
        _not_above=RunningAggregate("sum", frequency, WindowFrame.UP_TO),
        _above=RunningAggregate("sum", frequency, WindowFrame.AFTER),
    )
    n_rows = F.col("_not_above") + F.coalesce("_above", F.lit(0))
    percentile_aggs = [
        F.min(
            F.when(F.col("_not_above") * 100 >= n_rows * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative_counts.groupBy(*timeline.keys).agg(
        F.sum(frequency).alias("n_rows"), *percentile_aggs, *extra_aggs
    )
