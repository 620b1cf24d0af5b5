"""Forecast each collection's change volume from its hour-of-day seasonality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefold.functions.times import to_micros, micros_between
from changefold.operators.keyed import union_by_name

_HOUR = timedelta(hours=1)


def forecast_change_volume(
    changes: DataFrame,
    collections: Sequence[str],
    start: datetime,
    training_days: int,
    horizon_hours: int = 48,
) -> DataFrame:
    """Return forecast and actual counts of distinct events per collection for each hour after the training period.

    A collection's hour-of-day mean is noisy when events are sparse, so it is shrunk towards the seasonality pooled
    across all collections, to the extent that sampling noise explains the difference (James-Stein shrinkage).
    After the initial aggregation there is only one row per collection and hour.
    """
    training_hours = 24 * training_days
    hourly_counts = _hourly_counts(
        changes, collections, start, training_hours + horizon_hours
    )
    hour = F.col("hour")
    training_count = F.when(hour < training_hours, F.col("actual_events"))
    slot_means = hourly_counts.groupBy("coll_name", (hour % 24).alias("slot")).agg(
        F.avg(training_count).alias("own"),
        F.collect_list(
            F.when(hour >= training_hours, F.struct("hour", "actual_events"))
        ).alias("ahead"),
    )

    coll_mean = F.col("own")
    pooled_mean = F.col("shared")
    by_collection = Window.partitionBy("coll_name")
    by_slot = Window.partitionBy("slot")
    totals = slot_means.withColumns(
        {
            "daily": F.sum(coll_mean).over(by_collection),
            "in_slot": F.sum(coll_mean).over(by_slot),
        }
    )
    slot_share = F.try_divide(F.col("in_slot"), F.sum("daily").over(by_slot))
    pooled = totals.withColumn(
        "shared", F.col("daily") * F.coalesce(slot_share, F.lit(0.0))
    )
    noise_variance = F.sum(pooled_mean / training_days).over(by_collection)
    shrinkage = F.least(
        F.try_divide(
            noise_variance, F.sum(F.pow(coll_mean - pooled_mean, 2)).over(by_collection)
        ),
        F.lit(1.0),
    )

    forecasts = pooled.withColumn(
        "forecast_events", (1 - shrinkage) * coll_mean + shrinkage * pooled_mean
    )
    hour_start = F.timestamp_micros(
        F.unix_micros(F.lit(start)) + hour * to_micros(_HOUR)
    )
    return forecasts.select("*", F.inline("ahead")).select(
        "coll_name", hour_start.alias("hour_start"), "actual_events", "forecast_events"
    )


def _hourly_counts(
    changes: DataFrame, collections: Sequence[str], start: datetime, n_hours: int
) -> DataFrame:
    """Count distinct events per collection and hour offset from ``start``, filling empty hours with 0."""
    hour = F.floor(
        micros_between(F.lit(start), F.col("event_time")) / to_micros(_HOUR)
    ).alias("hour")
    in_range = (F.col("event_time") >= F.lit(start)) & (
        F.col("event_time") < F.lit(start + n_hours * _HOUR)
    )
    events = changes.filter(
        F.col("coll_name").isin(list(collections)) & in_range
    ).select("coll_name", hour, "seq")
    time_spine = changes.sparkSession.range(n_hours).select(
        F.explode(F.lit(list(collections))).alias("coll_name"),
        F.col("id").alias("hour"),
    )
    return (
        union_by_name(events, time_spine)
        .groupBy("coll_name", "hour")
        .agg(F.count_distinct("seq").alias("actual_events"))
    )
