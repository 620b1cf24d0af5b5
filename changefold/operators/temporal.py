"""Time-based joins and aggregations that avoid a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.folders import materialize
from changefold.functions.numbers import floor_to
from changefold.functions.times import (
    bucket_start,
    to_micros,
    micros_between,
    shift_timestamp,
)
from changefold.operators.graph import follow_chains
from changefold.operators.keyed import union_by_name
from changefold.operators.timeline import WindowFrame, RunningAggregate, Timeline


def get_time_bounds(df: DataFrame, time_col: str) -> tuple[Column, Column]:
    """Return the min and max timestamps as literals for file skipping, or null literals if there are none."""
    epoch_micros = F.unix_micros(time_col)
    min_micros, max_micros = df.agg(F.min(epoch_micros), F.max(epoch_micros)).first()
    return F.timestamp_micros(F.lit(min_micros)), F.timestamp_micros(F.lit(max_micros))


def as_of_join(
    df: DataFrame,
    readings: DataFrame,
    join_key: str,
    time_col: str,
    reading_time_col: str,
    tiebreaker_col: str,
) -> DataFrame:
    """Join each row to the latest reading for its key at or before its timestamp, as the struct ``reading``.

    Timestamp ties are resolved by the highest ``tiebreaker_col``. Null keys and null timestamps never match.
    """
    left_df = df.select(
        join_key,
        F.col(time_col).alias("_time"),
        F.lit(1).alias("_side"),
        F.struct("*").alias("_row"),
    ).withColumn("_spread", F.xxhash64("_row"))
    right_df = readings.dropna(subset=[join_key, reading_time_col]).select(
        join_key,
        F.col(reading_time_col).alias("_time"),
        F.lit(0).alias("_side"),
        F.col(tiebreaker_col).alias("_tie"),
        F.struct(*readings.drop(join_key).columns).alias("reading"),
    )
    combined_df = union_by_name(left_df, right_df)
    timeline = Timeline.of(
        combined_df, [join_key], ["_time", "_side", "_tie", "_spread"]
    )
    matched_df = timeline.scan(
        combined_df, reading=RunningAggregate("nearest", F.col("reading"))
    )
    return matched_df.filter(F.col("_side") == 1).select("_row.*", "reading")


def add_trailing_aggregates(
    df: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    until: Column,
    point_time: Column,
    span: timedelta,
    totals: Mapping[str, tuple[str, Column]],
) -> DataFrame:
    """Add per-key aggregates of ``points`` over each row's trailing window ``(until - span, until]``.

    ``totals`` maps output column names to ``("sum" | "min" | "max", value)``. Empty windows yield null.
    Null keys and null timestamps never match.

    Time is split into buckets of width ``span``, so a window covers a prefix of one bucket and a suffix of the
    previous one. Each point is emitted to its own bucket and the next. One forward and one backward pass per
    bucket then compute the two partial aggregates, regardless of how many points a window contains.
    """
    span_micros = to_micros(span)

    def build_bucket_columns(epoch_micros: Column) -> list[Column]:
        return [
            floor_to(epoch_micros, span_micros).alias("_bucket"),
            F.pmod(epoch_micros, F.lit(span_micros)).alias("_offset"),
        ]

    query_df = df.select(
        *keys,
        *build_bucket_columns(F.unix_micros(until)),
        F.lit(True).alias("_asks"),
        F.struct("*").alias("_row"),
    ).withColumn("_spread", F.xxhash64("_row"))
    value_cols = [value.alias(name) for name, (_, value) in totals.items()]
    bucketed_points_df = (
        points.select(*keys, F.unix_micros(point_time).alias("_time"), *value_cols)
        .dropna(subset=[*keys, "_time"])
        .withColumn("_delay", F.explode(F.lit([0, span_micros])))
        .select(
            *keys,
            *build_bucket_columns(F.col("_time") + F.col("_delay")),
            F.lit(False).alias("_asks"),
            "_delay",
            *totals,
        )
    )
    running_aggs = {}
    for name, (function, _) in totals.items():
        running_aggs[f"_own_{name}"] = RunningAggregate(
            function, F.when(F.col("_delay") == 0, F.col(name)), WindowFrame.BEFORE
        )
        running_aggs[f"_prior_{name}"] = RunningAggregate(
            function, F.when(F.col("_delay") > 0, F.col(name)), WindowFrame.AFTER
        )
    combined_df = union_by_name(query_df, bucketed_points_df)
    scanned_df = Timeline.of(
        combined_df, [*keys, "_bucket"], ["_offset", "_asks", "_spread"]
    ).scan(combined_df, **running_aggs)
    merged_aggs = [
        _merge_aggregates(
            function, F.col(f"_own_{name}"), F.col(f"_prior_{name}")
        ).alias(name)
        for name, (function, _) in totals.items()
    ]
    return scanned_df.filter("_asks").select("_row.*", *merged_aggs)


def compute_activity_periods(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate rows into periods (``period_start`` to ``period_end``) with no inactivity longer than ``gap``.

    Each key has at most one period per time bucket of width ``gap``, regardless of its row count, so a window
    over one key's periods is always small.
    """
    bucket = bucket_start(F.col(time_col), gap).alias("_bucket")
    bounds = [
        F.min(time_col).alias("period_start"),
        F.max(time_col).alias("period_end"),
    ]
    return df.groupBy(*keys, bucket).agg(*bounds, *measures).drop("_bucket")


def mark_gaps(periods: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Sessionize activity periods by adding ``paused_since`` and ``run_no``.

    ``paused_since`` is the end of the previous activity, set only after inactivity longer than ``gap``.
    ``run_no`` is a per-key session number that increments at each such gap.
    """
    window = Window.partitionBy(*keys).orderBy("period_start", "period_end")
    previous_end = F.max("period_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = micros_between(previous_end, F.col("period_start")) > to_micros(gap)
    marked_df = periods.withColumn("paused_since", F.when(exceeds_gap, previous_end))
    return marked_df.withColumn("run_no", F.count("paused_since").over(window))


def throttle(
    events: DataFrame, key: str, time_col: str, weight_col: str, cooldown: timedelta
) -> DataFrame:
    """Keep the first event per key, then each event at least ``cooldown`` after the last retained one.

    ``events`` must have one row per key and timestamp. A retained event's ``weight_col`` becomes the sum of its
    own weight and the weights of the events suppressed during its cooldown.

    Each event links to the first event at or after the end of its cooldown. Events with no predecessor within
    the cooldown are always retained, and the other retained events are found by following links from them.
    """
    events = materialize(events)
    timeline = Timeline.of(events, [key], [time_col])
    node = F.struct(key, time_col)
    previous_time = RunningAggregate("nearest", F.col(time_col), WindowFrame.BEFORE)
    within_cooldown = micros_between(F.col("_previous"), F.col(time_col)) < to_micros(
        cooldown
    )
    marked_df = timeline.scan(events, _previous=previous_time).withColumn(
        "_certain", ~within_cooldown.eqNullSafe(True)
    )

    reachable_df = follow_chains(
        _build_cooldown_edges(marked_df, key, time_col, cooldown)
    ).withColumn("_reached", F.lit(True))
    joined_df = marked_df.withColumn("node", node).join(reachable_df, "node", "left")
    last_retained_time = RunningAggregate(
        "nearest", F.when(F.col("_certain") | F.col("_reached"), F.col(time_col))
    )
    grouped = timeline.scan(joined_df, _kept_at=last_retained_time).groupBy(
        key, "_kept_at"
    )
    throttled_df = grouped.agg(
        F.min_by(F.struct(*events.columns), time_col).alias("_row"),
        F.sum(weight_col).alias(weight_col),
    )
    return throttled_df.select(
        F.col("_row").withField(weight_col, F.col(weight_col)).alias("_row")
    ).select("_row.*")


def _build_cooldown_edges(
    marked_df: DataFrame, key: str, time_col: str, cooldown: timedelta
) -> DataFrame:
    """Link each event to the first event at or after the end of its cooldown, unless that event starts a chain."""
    nodes_df = marked_df.select(
        key,
        time_col,
        F.struct(F.struct(key, time_col).alias("node"), "_certain").alias("_moment"),
    )
    cooldown_ends_df = nodes_df.withColumns(
        {
            time_col: shift_timestamp(F.col(time_col), cooldown),
            "_is_moment": F.lit(False),
        }
    )
    combined_df = union_by_name(
        cooldown_ends_df, nodes_df.withColumn("_is_moment", F.lit(True))
    )
    next_event = RunningAggregate(
        "nearest", F.when(F.col("_is_moment"), F.col("_moment")), WindowFrame.AFTER
    )
    scanned_df = Timeline.of(combined_df, [key], [time_col, "_is_moment"]).scan(
        combined_df, _next=next_event
    )
    return scanned_df.filter(~F.col("_is_moment") & ~F.col("_next._certain")).select(
        F.col("_moment.node").alias("node"),
        F.col("_next.node").alias("successor"),
        F.col("_moment._certain").alias("is_start"),
    )


def _merge_aggregates(function: str, left: Column, right: Column) -> Column:
    if function == "sum":
        return F.coalesce(left + right, left, right)
    return {"min": F.least, "max": F.greatest}[function](left, right)
