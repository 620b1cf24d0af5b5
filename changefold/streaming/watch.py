"""Jobs that audit and monitor the change feed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changefold.functions.times import bucket_start
from changefold.operators.changes import change_log_entries, with_activity_kind
from changefold.schema import COLLECTION_NAMES, DATABASE
from changefold.sinks.tables import KeyedTable
from changefold.sources.streams import source_change_stream
from changefold.streaming.dedup import stream_dedup
from changefold.streaming.job import StreamingJob, stream_into, stream_to_files

_RATE_KEY = ["db_name", "coll_name", "window_start"]
_EVENT_KIND_BY_COUNT_COLUMN = {
    "n_inserts": "insert",
    "n_updates": "update",
    "n_soft_deletes": "soft_delete",
    "n_deletes": "delete",
    "n_other": "other",
}


def sink_change_log(changes: DataFrame, path: str) -> DataStreamWriter:
    """Append one audit entry per distinct change event to a Parquet directory."""
    return stream_to_files(stream_dedup(change_log_entries(changes), ["seq"]), path)


@dataclass(kw_only=True)
class ChangeLogJob(StreamingJob):
    """Write an audit log for several collections read as one stream.

    Payloads are not parsed, so a malformed one cannot fail the job.
    """

    database: str | None = DATABASE
    collections: Sequence[str] = COLLECTION_NAMES

    def stages(self) -> dict[str, DataStreamWriter]:
        changes = source_change_stream(
            self.spark, self.source, self.database, self.collections
        )
        return {"log": sink_change_log(changes, self.path("log"))}

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.path("log"))


@dataclass(kw_only=True)
class ChangeRatesJob(StreamingJob):
    """Count events by kind, and the distinct documents affected, per collection and event-time window."""

    window: timedelta = timedelta(minutes=5)

    def __post_init__(self) -> None:
        self.rates = KeyedTable(self.spark, self.path("rates"), _RATE_KEY)

    def stages(self) -> dict[str, DataStreamWriter]:
        # Structured Streaming does not support distinct counts. Explode each event into one row keyed by seq and
        # one keyed by doc_id; after deduplication, regular counts of those rows are exact distinct counts.
        count_entries = F.array(
            F.struct("seq", "kind", F.lit(None).alias("doc_id")),
            F.struct(F.lit(None).alias("seq"), F.lit(None).alias("kind"), "doc_id"),
        )
        changes = with_activity_kind(source_change_stream(self.spark, self.source))
        windowed = changes.withColumn(
            "window_start", bucket_start(F.col("event_time"), self.window)
        )
        deduplicated = stream_dedup(
            windowed.select(*_RATE_KEY, F.inline(count_entries)),
            [*_RATE_KEY, "seq", "doc_id"],
        )
        rates = deduplicated.groupBy(*_RATE_KEY).agg(
            *(
                F.count_if(F.col("kind") == kind).alias(name)
                for name, kind in _EVENT_KIND_BY_COUNT_COLUMN.items()
            ),
            F.count("doc_id").alias("n_documents"),
        )
        return {"count": stream_into(rates, self.rates.upsert)}

    def result(self) -> DataFrame:
        return self.rates.read()
