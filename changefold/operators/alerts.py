"""Alerts for significant changes, trend deviations, transaction velocity, outliers and impossible travel."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefold.folders import keeps_only_result, materialize
from changefold.functions.documents import Field
from changefold.functions.numbers import deviates_from, is_finite, sum_money
from changefold.functions.places import distance_km
from changefold.functions.times import (
    bucket_start,
    to_micros,
    seconds_between,
    shift_timestamp,
)
from changefold.operators.changes import filter_document_events, is_operation
from changefold.operators.history import parse_events
from changefold.operators.keyed import lookup_join
from changefold.operators.quantiles import compute_exact_percentiles
from changefold.operators.temporal import add_trailing_aggregates
from changefold.operators.timeline import WindowFrame, RunningAggregate, Timeline
from changefold.schema import DOCUMENT_KEY


def detect_significant_changes(
    readings: DataFrame, timeline: Timeline, value_col: str, ratio: float
) -> DataFrame:
    """Return the readings whose relative change from the previous value for the same key exceeds ``ratio``.

    Adds a ``previous`` struct with the previous reading's value and order columns. A null value resets the baseline.
    """
    previous = RunningAggregate(
        "nearest", F.struct(*timeline.order, value_col), WindowFrame.BEFORE
    )
    with_previous = timeline.scan(readings, previous=previous)
    return with_previous.filter(
        deviates_from(F.col(value_col), F.col("previous")[value_col], ratio)
    )


def alert_significant_change(
    changes: DataFrame,
    field: Field,
    ratio: float = 0.5,
    keys: Sequence[str] = DOCUMENT_KEY,
) -> DataFrame:
    """Return the events that change a numeric field by more than ``ratio``; see ``detect_significant_changes``.

    Events without a parseable value are skipped, and values are never compared across a delete.
    """
    events = parse_events(changes, [field.name]).withColumn(
        field.column, field.of(F.col("payload"))
    )
    is_relevant = is_operation("delete") | F.col(field.column).isNotNull()
    readings = events.filter(is_relevant).select(
        *keys, "seq", "event_time", field.column
    )
    return detect_significant_changes(
        readings,
        Timeline.of(filter_document_events(changes), keys, ["seq"]),
        field.column,
        ratio,
    )


def alert_trend(
    rows: DataFrame,
    key_col: str,
    time_col: str,
    amount_col: str,
    bucket_size: timedelta = timedelta(days=1),
    n_buckets: int = 7,
    ratio: float = 0.5,
    open_ended: bool = False,
) -> DataFrame:
    """Return the time buckets whose ``total`` deviates by more than ``ratio`` from the trailing mean (``baseline``).

    A key's buckets run from its first row to the latest row across all keys. Empty buckets count as 0, and the first
    ``n_buckets`` never alert. Each non-empty bucket is exploded into the later buckets whose baseline includes it,
    which also generates the relevant empty buckets. If ``open_ended``, empty buckets after the latest row are
    evaluated too, so a key's alerts are independent of other keys.
    """
    bucketed = rows.dropna(subset=[time_col]).withColumn(
        "filled", bucket_start(F.col(time_col), bucket_size)
    )
    totals = bucketed.groupBy(key_col, "filled").agg(
        sum_money(F.col(amount_col)).alias("total")
    )
    exploded = totals.withColumn(
        "first", F.min("filled").over(Window.partitionBy(key_col))
    ).withColumn(
        "age", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_buckets)))
    )
    start = F.timestamp_micros(
        F.unix_micros("filled") + F.col("age") * to_micros(bucket_size)
    )
    buckets = exploded.groupBy(key_col, "first", start.alias("bucket_start")).agg(
        sum_money(F.when(F.col("age") == 0, F.col("total"))).alias("total"),
        sum_money(F.when(F.col("age") > 0, F.col("total"))).alias("before"),
    )
    last_bucket = (
        F.col("bucket_start") if open_ended else bucketed.agg(F.max("filled")).scalar()
    )
    in_range = F.col("bucket_start").between(
        shift_timestamp(F.col("first"), bucket_size * n_buckets), last_bucket
    )
    scaled_total = F.col("total") * n_buckets
    return buckets.filter(
        in_range & deviates_from(scaled_total, F.col("before"), ratio)
    ).select(
        key_col,
        "bucket_start",
        "total",
        (F.col("before").cast("double") / n_buckets).alias("baseline"),
        F.when(scaled_total > F.col("before"), "up")
        .otherwise("down")
        .alias("direction"),
    )


@keeps_only_result
def alert_transaction_velocity(
    transactions: DataFrame, span: timedelta = timedelta(minutes=10), min_count: int = 5
) -> DataFrame:
    """Return transactions whose user has at least ``min_count`` in the trailing ``span``, including timestamp ties."""
    amount = F.col("transaction_amount")
    time = F.col("transaction_time")
    valid = transactions.dropna(subset=["user_id", "transaction_time"]).filter(
        is_finite(amount)
    )
    valid = materialize(valid.select("transaction_id", "user_id", time, amount))
    aggregates = {"n_in_span": ("sum", F.lit(1)), "largest_amount": ("max", amount)}
    windowed = add_trailing_aggregates(
        valid.drop(amount), valid, ["user_id"], time, time, span, aggregates
    )
    return windowed.filter(F.col("n_in_span") >= min_count)


@keeps_only_result
def alert_unusual_amount(
    transactions: DataFrame, min_count: int = 8, fence: float = 3.0
) -> DataFrame:
    """Return transactions whose amount is more than ``fence`` interquartile ranges above the user's upper quartile."""
    amount = F.col("transaction_amount")
    valid = transactions.dropna(subset=["user_id"]).filter(is_finite(amount))
    valid = materialize(valid.select("transaction_id", "user_id", amount))
    timeline = Timeline.of(valid, ["user_id"], ["transaction_amount"])
    quartiles = {"lower_quartile": 25, "upper_quartile": 75}
    user_stats = compute_exact_percentiles(
        valid, timeline, quartiles, [F.max(amount).alias("largest")]
    )
    threshold = F.col("upper_quartile") + fence * (
        F.col("upper_quartile") - F.col("lower_quartile")
    )
    flagged = user_stats.filter(
        (F.col("n_rows") >= min_count) & (F.col("largest") > threshold)
    )
    return lookup_join(
        valid, flagged.select("user_id", *quartiles), ["user_id"], "inner"
    ).filter(amount > threshold)


def alert_location_jump(
    positions: DataFrame, min_km: float = 500.0, max_km_per_hour: float = 1000.0
) -> DataFrame:
    """Detect impossible travel: return positions too far from the user's previous position for the elapsed time."""
    locations = positions.dropna(subset=["user_id", "doc_time"]).select(
        "user_id",
        "doc_time",
        "doc_id",
        F.struct("doc_id", "doc_time", "longitude", "latitude").alias("here"),
    )
    timeline = Timeline.of(locations, ["user_id"], ["doc_time", "doc_id"])
    movements = timeline.scan(
        locations,
        previous=RunningAggregate("nearest", F.col("here"), WindowFrame.BEFORE),
    ).select(
        "doc_id",
        "user_id",
        F.col("previous.doc_id").alias("previous_doc_id"),
        distance_km(F.col("previous"), F.col("here")).alias("distance_km"),
        seconds_between(F.col("previous.doc_time"), F.col("doc_time")).alias(
            "elapsed_seconds"
        ),
    )
    reachable_km = F.col("elapsed_seconds") / 3600 * max_km_per_hour
    return movements.filter(
        F.col("distance_km") > F.greatest(reachable_km, F.lit(min_km))
    )
