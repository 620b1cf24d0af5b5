"""Deduplication across micro-batches, tracking seen keys in Spark's state store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stream_dedup(
    stream: DataFrame,
    keys: Sequence[str],
    time_column: str | None = None,
    watermark_delay: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Deduplicate a stream, emitting one arbitrary row per key.

    Spark shuffles all duplicates of a key to one task, so rows are first deduplicated per input partition to
    limit skew.

    Keys are retained indefinitely by default. If ``time_column`` is set, they are retained for at least
    ``watermark_delay`` of event time, and rows behind the watermark are dropped because they can no longer be
    checked. See ``ExpiringDedupJob`` for how to handle these late rows.
    """
    salted = stream.withColumn("_salt", F.spark_partition_id())
    if time_column is None:
        return (
            salted.dropDuplicates([*keys, "_salt"])
            .drop("_salt")
            .dropDuplicates(list(keys))
        )
    watermarked = salted.withWatermark(
        time_column, f"{watermark_delay.total_seconds()} seconds"
    )
    partially_deduplicated = watermarked.dropDuplicatesWithinWatermark(
        [*keys, "_salt"]
    ).drop("_salt")
    return partially_deduplicated.dropDuplicatesWithinWatermark(list(keys))


def stream_dedup_ordered(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit each key's first row by ``order_by`` once, for duplicates that may differ. Requires update output mode.

    Spark's deduplication keeps an arbitrary row within a batch. An aggregation selects the first row and combines
    duplicates before the shuffle, but re-emits a key whenever it appears in a later batch. Since
    ``current_timestamp`` is constant within a batch, even on replay, a key is new if and only if its minimum and
    maximum batch timestamps are equal.
    """
    batch_time = F.col("_batch_time")
    value_columns = [
        column
        for column in stream.columns
        if column not in keys and column not in order_by
    ]
    aggregated = (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min(F.struct(*order_by, *value_columns)).alias("_first"),
            (F.min(batch_time) == F.max(batch_time)).alias("_new"),
        )
    )
    return aggregated.filter("_new").select(*keys, "_first.*").select(*stream.columns)
