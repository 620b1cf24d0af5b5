"""Streaming jobs that raise alerts as records arrive."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changefold.functions.documents import Field, as_money
from changefold.operators.alerts import alert_trend, detect_significant_changes
from changefold.operators.changes import match_operation
from changefold.operators.keyed import get_latest_by_key, lookup_join, union_by_name
from changefold.operators.monitoring import feed_stalls
from changefold.operators.records import parse_documents_with_id
from changefold.operators.temporal import compute_activity_periods, throttle
from changefold.operators.timeline import Timeline
from changefold.operators.transactions import (
    ALERT_AMOUNT,
    LARGE_AMOUNT,
    alert_high_value,
)
from changefold.plans.saved_filters import match_saved_filters
from changefold.schema import (
    ARRIVAL_ORDER,
    COLLECTION_NAMES,
    DATABASE,
    DOCUMENT_KEY,
    SALES,
)
from changefold.sinks.tables import BatchTable, CompactingTable, KeyedTable
from changefold.sources.streams import source_change_stream, source_topic_stream
from changefold.sources.tables import SCHEMAS, scan_collection
from changefold.streaming.dedup import stream_dedup
from changefold.streaming.job import StreamingJob, stream_fanout
from changefold.streaming.state import StoreRevenueJob
from changefold.streaming.transactions import TransactionTopicJob


@dataclass(kw_only=True)
class AlertCooldownJob(TransactionTopicJob):
    """Notify a user of a high-value transaction, then suppress and count further alerts for the ``quiet`` period."""

    threshold: float = LARGE_AMOUNT
    alert_threshold: float = ALERT_AMOUNT
    quiet: timedelta = timedelta(minutes=30)

    def __post_init__(self) -> None:
        self.notifications = KeyedTable(
            self.spark, self.path("notifications"), ["user_id", "notified_at"]
        )
        self.last_notified = KeyedTable(
            self.spark, self.path("last_notified"), ["user_id"]
        )

    def stages(self) -> dict[str, DataStreamWriter]:
        alerts = alert_high_value(self.kept(self.threshold), self.alert_threshold)
        return {"notify": stream_fanout(alerts, [self._notify])}

    def result(self) -> DataFrame:
        return self.notifications.read().select(
            "alert.transaction_id",
            "user_id",
            "notified_at",
            "alert.transaction_amount",
            (F.col("n_alerts") - 1).alias("n_suppressed"),
        )

    def _notify(self, alerts: DataFrame, batch_id: int) -> None:
        # Order by batch ID first, so that a notification already sent takes precedence over a newer alert on ties.
        alert = F.struct(
            F.lit(batch_id).cast("bigint"),
            *ARRIVAL_ORDER,
            "transaction_id",
            "transaction_amount",
        )
        candidates = alerts.select(
            "user_id",
            F.col("record_time").alias("notified_at"),
            alert.alias("alert"),
            F.lit(1).alias("n_alerts"),
        )
        previous = self.last_notified.lookup(alerts.select("user_id"), before=batch_id)
        if previous is not None:
            # A late alert from a lagging partition counts toward the user's most recent notification.
            joined = lookup_join(
                candidates,
                previous.select("user_id", F.col("notified_at").alias("since")),
                ["user_id"],
            )
            candidates = union_by_name(
                joined.withColumn("notified_at", F.greatest("notified_at", "since")),
                previous,
            )
        alert_counts = candidates.groupBy("user_id", "notified_at").agg(
            F.min("alert").alias("alert"), F.sum("n_alerts").alias("n_alerts")
        )
        self.notifications.upsert(
            throttle(alert_counts, "user_id", "notified_at", "n_alerts", self.quiet),
            batch_id,
        )
        latest = get_latest_by_key(
            self.notifications.read_batch(batch_id), ["user_id"], ["notified_at"]
        )
        self.last_notified.upsert(latest, batch_id)


@dataclass(kw_only=True)
class PriceChangeAlertJob(StreamingJob):
    """Alert when the relative price change between consecutive versions of a document exceeds ``ratio``."""

    topic: str = f"{DATABASE}.{SALES.name}"
    field: str = "price"
    ratio: float = 0.5

    def __post_init__(self) -> None:
        self.alerts = CompactingTable(self.spark, self.path("alerts"))
        self.last_prices = KeyedTable(self.spark, self.path("last_prices"), ["doc_id"])

    def stages(self) -> dict[str, DataStreamWriter]:
        records = source_topic_stream(self.spark, self.source, [self.topic])
        versions = parse_documents_with_id(
            records, [Field("price", self.field, as_money)]
        )
        prices = versions.select("doc_id", *ARRIVAL_ORDER, "price").dropna(
            subset=["price"]
        )
        return {"compare": stream_fanout(prices, [self._compare])}

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _compare(self, prices: DataFrame, batch_id: int) -> None:
        previous_prices = self.last_prices.lookup(
            prices.select("doc_id"), before=batch_id
        )
        price_history = union_by_name(
            prices.withColumn("is_new", F.lit(True)), previous_prices
        )
        timeline = Timeline.of(price_history, ["doc_id"], ["is_new", *ARRIVAL_ORDER])
        price_changes = detect_significant_changes(
            price_history, timeline, "price", self.ratio
        ).select(
            "partition_no",
            "record_offset",
            "record_time",
            "doc_id",
            F.col("previous.price").alias("old_price"),
            F.col("price").alias("new_price"),
        )
        self.alerts.append(price_changes, batch_id)
        self.last_prices.upsert(
            get_latest_by_key(prices, ["doc_id"], ARRIVAL_ORDER), batch_id
        )


@dataclass(kw_only=True)
class TrendAlertJob(StoreRevenueJob):
    """Track the periods in which a store's revenue deviates from its trailing average by more than ``ratio``.

    Each batch recomputes alerts for the affected stores, so a correction can also retract an alert. A store's row
    includes precomputed alerts for future periods without sales; they appear once any store has a sale in that period.
    """

    period: timedelta = timedelta(days=1)
    n_periods: int = 7
    ratio: float = 0.5

    def __post_init__(self) -> None:
        super().__post_init__()
        self.stores = KeyedTable(self.spark, self.path("stores"), ["store_location"])

    def result(self) -> DataFrame:
        stores = self.stores.read()
        alerts = stores.select("store_location", F.inline("alerts"))
        return alerts.filter(
            F.col("bucket_start") <= stores.agg(F.max("last_period")).scalar()
        )

    def _update(self, changes: DataFrame, batch_id: int) -> None:
        super()._update(changes, batch_id)
        key, time = "store_location", "period_start"
        affected_stores = self.totals.read_batch(batch_id).select(key)
        totals = self.totals.lookup(affected_stores, before=batch_id + 1)
        alerts = alert_trend(
            totals,
            key,
            time,
            "revenue",
            self.period,
            self.n_periods,
            self.ratio,
            open_ended=True,
        )
        alert_structs = alerts.select(key, F.struct(*alerts.columns[1:]).alias("alert"))
        by_store = union_by_name(
            affected_stores, totals.select(key, time), alert_structs
        ).groupBy(key)
        store_alerts = by_store.agg(
            F.max(time).alias("last_period"), F.collect_list("alert").alias("alerts")
        )
        self.stores.upsert(
            store_alerts, batch_id, remove_if=F.col("last_period").isNull()
        )


@dataclass(kw_only=True)
class SavedFilterAlertJob(StreamingJob):
    """Match every inserted document against the saved filters, which are reloaded for each batch."""

    filters_path: str

    def __post_init__(self) -> None:
        self.alerts = CompactingTable(self.spark, self.path("alerts"))

    def stages(self) -> dict[str, DataStreamWriter]:
        inserts = match_operation(
            source_change_stream(self.spark, self.source), ["insert"]
        )
        documents = stream_dedup(
            inserts.select("seq", *DOCUMENT_KEY, "full_document"), ["seq"]
        )
        return {"match": stream_fanout(documents, [self._match])}

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _match(self, inserts: DataFrame, batch_id: int) -> None:
        conditions = scan_collection(
            self.spark, self.filters_path, SCHEMAS["filter_rules"]
        )
        self.alerts.append(
            match_saved_filters(inserts, "full_document", conditions).drop(
                "full_document"
            ),
            batch_id,
        )


@dataclass(kw_only=True)
class FeedStallJob(StreamingJob):
    """Report each gap longer than ``silence`` in a collection's change feed, once the feed resumes."""

    database: str = DATABASE
    collections: Sequence[str] = COLLECTION_NAMES
    silence: timedelta = timedelta(minutes=15)

    def __post_init__(self) -> None:
        self.stalls = CompactingTable(self.spark, self.path("stalls"))
        self.watched = BatchTable(self.spark, self.path("watched"))

    def stages(self) -> dict[str, DataStreamWriter]:
        changes = source_change_stream(
            self.spark, self.source, self.database, self.collections
        )
        periods = compute_activity_periods(
            changes, ["coll_name"], "received_at", self.silence
        )
        return {"watch": stream_fanout(periods, [self._report])}

    def result(self) -> DataFrame:
        return self.stalls.read()

    def _report(self, periods: DataFrame, batch_id: int) -> None:
        # Treat the time range of earlier batches as one period, so that redelivery cannot reopen a reported stall.
        periods = union_by_name(periods, self.watched.read_before(batch_id))
        self.stalls.append(feed_stalls(periods, ["coll_name"], self.silence), batch_id)
        covered_ranges = periods.groupBy("coll_name").agg(
            F.min("period_start").alias("period_start"),
            F.max("period_end").alias("period_end"),
        )
        self.watched.replace(covered_ranges, batch_id)
