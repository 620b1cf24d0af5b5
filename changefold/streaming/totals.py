"""Jobs that maintain running aggregates of the transaction topic in keyed tables."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changefold.functions.times import shift_timestamp
from changefold.operators.activity import user_sessions
from changefold.operators.enrich import enrich_ip_range
from changefold.operators.temporal import get_time_bounds
from changefold.operators.transactions import (
    LARGE_AMOUNT,
    compute_location_sliding_totals,
    compute_user_avg_by_window,
    user_totals,
)
from changefold.sinks.tables import CompactingTable, StagingTable, KeyedTable
from changefold.sources.tables import SCHEMAS, scan_collection
from changefold.streaming.job import stream_fanout, stream_into
from changefold.streaming.transactions import TransactionTopicJob


@dataclass(kw_only=True)
class _AggregationJob(TransactionTopicJob):
    """Deduplicate into the staging table ``counted``, then aggregate that table into ``totals``.

    Two stages are needed because Spark allows only one updating aggregation per query. Both use the state store,
    so the cost of a batch is proportional to its size, regardless of how long the job has run.
    """

    keys: ClassVar[tuple[str, ...]]
    threshold: float = LARGE_AMOUNT

    def __post_init__(self) -> None:
        self.counted = StagingTable(self.spark, self.path("counted"))
        self.totals = KeyedTable(self.spark, self.path("totals"), self.keys)

    def stages(self) -> dict[str, DataStreamWriter]:
        deduplicated = self.kept(self.threshold)
        totals = self._aggregate(self.counted.read_stream(deduplicated.schema))
        return {
            "deduplicate": self._store(deduplicated),
            "aggregate": stream_into(totals, self.totals.upsert),
        }

    def result(self) -> DataFrame:
        return self.totals.read()

    def _store(self, transactions: DataFrame) -> DataStreamWriter:
        return stream_into(transactions, self.counted.append)

    @abstractmethod
    def _aggregate(self, transactions: DataFrame) -> DataFrame:
        """Aggregate the transactions to one row per combination of ``keys``."""


@dataclass(kw_only=True)
class UserTotalsJob(_AggregationJob):
    """Maintain each user's total and count of large transactions."""

    keys = ("user_id",)

    def _aggregate(self, transactions: DataFrame) -> DataFrame:
        return user_totals(transactions)


@dataclass(kw_only=True)
class WindowAverageJob(_AggregationJob):
    """Maintain the average large transaction per user and event-time window. Late records are always included."""

    keys = ("user_id", "window_start")
    window: timedelta = timedelta(minutes=5)

    def _aggregate(self, transactions: DataFrame) -> DataFrame:
        return compute_user_avg_by_window(transactions, self.window)


@dataclass(kw_only=True)
class LocationTotalsJob(_AggregationJob):
    """Maintain sliding-window totals of large transactions per location.

    Late records and records without a timestamp are written to ``set_aside``. Lateness is based on each record's
    own delay rather than a watermark, so it does not depend on batch boundaries.
    """

    keys = ("location", "window_start")
    ip_ranges_path: str
    window: timedelta = timedelta(hours=1)
    slide: timedelta = timedelta(minutes=15)
    max_delay: timedelta = timedelta(minutes=10)

    def __post_init__(self) -> None:
        super().__post_init__()
        self.set_aside = CompactingTable(self.spark, self.path("set_aside"))

    def _store(self, transactions: DataFrame) -> DataStreamWriter:
        sinks = [
            lambda batch_df, batch_id: self.counted.append(
                batch_df.filter(self._is_timely()), batch_id
            ),
            lambda batch_df, batch_id: self.set_aside.append(
                batch_df.filter(~self._is_timely()), batch_id
            ),
        ]
        return stream_fanout(transactions, sinks)

    def _is_timely(self) -> Column:
        return (
            F.col("record_time")
            <= shift_timestamp(F.col("transaction_time"), self.max_delay)
        ).eqNullSafe(True)

    def _aggregate(self, transactions: DataFrame) -> DataFrame:
        ip_ranges = scan_collection(
            self.spark, self.ip_ranges_path, SCHEMAS["ip_ranges"]
        )
        return compute_location_sliding_totals(
            enrich_ip_range(transactions, ip_ranges), self.window, self.slide
        )


@dataclass(kw_only=True)
class UserSessionsJob(TransactionTopicJob):
    """Maintain each user's activity sessions. A late record can extend or merge sessions of any age.

    Spark's session windows do not support update mode, so the sessions table is used as the state.
    """

    gap: timedelta = timedelta(minutes=30)

    def __post_init__(self) -> None:
        self.sessions = KeyedTable(
            self.spark,
            self.path("sessions"),
            ["user_id", "session_start"],
            lookup_by=["user_id"],
        )

    def stages(self) -> dict[str, DataStreamWriter]:
        return {"sessions": stream_fanout(self.kept(threshold=None), [self._update])}

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _update(self, transactions: DataFrame, batch_id: int) -> None:
        min_time, _ = get_time_bounds(transactions, "transaction_time")
        is_candidate = F.col("session_end") >= shift_timestamp(min_time, -self.gap)
        stored_sessions = self.sessions.lookup(
            transactions.select("user_id"), before=batch_id, within=is_candidate
        )
        updated_sessions = user_sessions(transactions, self.gap, stored_sessions)
        # Upsert each session by its start time and delete the old keys of any sessions merged into it.
        keyed = updated_sessions.withColumn(
            "key", F.explode(F.array_union("replaces", F.array("session_start")))
        )
        count = F.when(
            F.col("key") == F.col("session_start"), F.col("n_transactions")
        ).otherwise(0)
        updates = keyed.withColumns(
            {"session_start": F.col("key"), "n_transactions": count}
        ).drop("key", "replaces")
        self.sessions.upsert(updates, batch_id, remove_if=F.col("n_transactions") == 0)
