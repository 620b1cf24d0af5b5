"""Topic and change feed monitoring: offset gaps, malformed events, latency and hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.functions.times import seconds_between, utc_date
from changefold.operators.changes import (
    deduplicate_events,
    is_document_event,
    is_operation,
    has_full_document,
    with_payload,
)
from changefold.operators.quantiles import compute_exact_percentiles
from changefold.operators.temporal import mark_gaps
from changefold.operators.timeline import WindowFrame, RunningAggregate, Timeline
from changefold.schema import DOCUMENT_KEY, DOCUMENT_SORT_KEY
from changefold.session import parallelism

_OFFSETS_PER_WORD = 63


def audit_topic_offsets(records: DataFrame) -> DataFrame:
    """Report record count, offset range, gaps, null values, bytes and latest record time per topic partition.

    A partition can be too large to sort, so offsets are encoded in bitmap words, where consecutive offsets are
    adjacent bits. Words overlap by one bit: a word's first offset is also the last bit of the previous word.
    Each pair of successive records with non-consecutive offsets counts as one gap.
    """
    offset = F.col("record_offset")
    bit_index = F.pmod(offset, F.lit(_OFFSETS_PER_WORD)).cast("int")
    bit_indices = F.when(bit_index == 0, F.lit([0, _OFFSETS_PER_WORD])).otherwise(
        F.array(bit_index)
    )
    is_primary_bit = F.col("bit") < _OFFSETS_PER_WORD
    bitmap_words = (
        records.withColumn("bit", F.explode(bit_indices))
        .groupBy("topic", "partition_no", (offset - F.col("bit")).alias("word"))
        .agg(
            F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask"),
            F.count_if(is_primary_bit).alias("n_records"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.count_if(is_primary_bit & F.col("record_value").isNull()).alias(
                "n_null_values"
            ),
            F.sum(F.when(is_primary_bit, F.octet_length("record_value"))).alias(
                "value_bytes"
            ),
            F.max("record_time").alias("last_record_time"),
        )
    )
    n_consecutive_pairs = F.bit_count(
        F.col("mask").bitwiseAND(F.shiftrightunsigned("mask", 1))
    )
    return bitmap_words.groupBy("topic", "partition_no").agg(
        F.sum("n_records").alias("n_records"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.sum("n_records") - 1 - F.sum(n_consecutive_pairs)).alias("n_gaps"),
        F.sum("n_null_values").alias("n_null_values"),
        F.coalesce(F.sum("value_bytes"), F.lit(0)).alias("value_bytes"),
        F.max("last_record_time").alias("last_record_time"),
    )


def audit_change_feed(changes: DataFrame) -> DataFrame:
    """Compute change feed data quality metrics per collection.

    ``n_repeats`` counts duplicate deliveries and ``n_other`` counts non-document events. Among document events,
    ``n_damaged`` have an unparseable payload, ``n_overtaken`` arrived after a later change to the same document,
    ``n_orphans`` update or delete a missing document, and ``n_double_inserts`` insert one that already exists.
    """
    is_malformed = (~is_operation("delete") & F.col("payload").isNull()).alias(
        "damaged"
    )
    parsed = with_payload(changes, only=["_id"])
    events = parsed.groupBy(
        *DOCUMENT_KEY, "seq", "operation_type", "received_at", is_malformed
    ).count()
    is_document_change = is_document_event()
    scanned = Timeline.of(changes, DOCUMENT_SORT_KEY, ["seq"]).scan(
        events,
        present=RunningAggregate(
            "nearest",
            F.when(is_operation("insert", "replace", "delete"), has_full_document()),
            WindowFrame.BEFORE,
        ),
        next_arrival=RunningAggregate(
            "min", F.when(is_document_change, F.col("received_at")), WindowFrame.AFTER
        ),
    )
    document_exists = F.col("present").eqNullSafe(True)
    checks = {
        "n_damaged": F.col("damaged"),
        "n_overtaken": F.col("received_at") > F.col("next_arrival"),
        "n_orphans": is_operation("update", "delete") & ~document_exists,
        "n_double_inserts": is_operation("insert") & document_exists,
    }
    return scanned.groupBy("db_name", "coll_name").agg(
        F.count("*").alias("n_events"),
        F.sum(F.col("count") - 1).alias("n_repeats"),
        F.count_if(~is_document_change).alias("n_other"),
        *(
            F.count_if(is_document_change & condition).alias(name)
            for name, condition in checks.items()
        ),
    )


def compute_feed_freshness(changes: DataFrame, slow_seconds: float = 5.0) -> DataFrame:
    """Compute delivery latency per collection and day: exact percentiles, maximum and number of slow events."""
    delays = changes.select(
        "seq",
        "db_name",
        "coll_name",
        utc_date(F.col("event_time")).alias("event_date"),
        seconds_between(F.col("event_time"), F.col("received_at")).alias("delay"),
    )
    timeline = Timeline.of(delays, ["db_name", "coll_name", "event_date"], ["delay"])
    percentiles = {"p50_seconds": 50, "p95_seconds": 95, "p99_seconds": 99}
    extra_aggs = [
        F.sum(
            F.when(F.col("delay") > slow_seconds, F.col("frequency")).otherwise(0)
        ).alias("n_slow"),
        F.max("delay").alias("max_seconds"),
    ]
    return compute_exact_percentiles(
        deduplicate_events(delays), timeline, percentiles, extra_aggs
    ).select(
        *timeline.keys,
        F.col("n_rows").alias("n_events"),
        "n_slow",
        *percentiles,
        "max_seconds",
    )


def feed_stalls(
    periods: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Return the gaps strictly longer than ``max_gap`` between the periods from ``compute_activity_periods``."""
    stalls = mark_gaps(periods, keys, max_gap).dropna(subset=["paused_since"])
    return stalls.select(
        *keys,
        F.col("paused_since").alias("silent_from"),
        F.col("period_start").alias("resumed_at"),
        seconds_between(F.col("paused_since"), F.col("period_start")).alias(
            "silent_seconds"
        ),
    )


def approx_hot_documents(changes: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find hot documents with a frequent-items sketch, in a single pass and without shuffling rows.

    Every document with at least ``min_share`` of the rows is reported, and none with less than half of that.
    """
    # The sketch error is at most 3.5 / capacity of the total; this capacity keeps it within min_share / 4.
    capacity = math.ceil(14 / min_share)
    cutoff = 0.75 * min_share
    keys = changes.dropna(subset=["doc_id"]).select(
        F.to_json(F.struct(*DOCUMENT_KEY)).alias("key")
    )
    top_k = F.call_function(
        "approx_top_k", F.col("key"), F.lit(math.ceil(2 / min_share)), F.lit(capacity)
    )
    # One sketch per core rather than one per file keeps the final merge small.
    summary = keys.coalesce(parallelism(changes.sparkSession)).agg(
        top_k.alias("top"), F.count("*").alias("n_total")
    )
    hot_keys = summary.select(F.inline("top"), "n_total").filter(
        F.col("count") >= F.col("n_total") * cutoff
    )
    document_key = F.from_json("item", changes.select(*DOCUMENT_KEY).schema)
    return hot_keys.withColumn("document", document_key).select(
        "document.*", F.col("count").alias("estimated_rows"), "n_total"
    )
