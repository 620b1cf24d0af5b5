"""Ingestion jobs that land raw topic records and change events in storage for batch queries to read."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changefold.folders import materialize
from changefold.operators.envelopes import (
    ACCEPTED,
    EVENT_COLUMNS,
    mark_duplicates,
    validate_envelopes,
)
from changefold.schema import CROSS_TOPIC_ORDER
from changefold.sinks.tables import (
    BatchTable,
    CompactingTable,
    KeyedTable,
    append_split,
)
from changefold.sources.streams import (
    StreamSource,
    source_change_stream,
    source_topic_stream,
)
from changefold.streaming.dedup import stream_dedup
from changefold.streaming.job import StreamingJob, stream_fanout, stream_to_files


@dataclass(kw_only=True)
class TopicArchiveJob(StreamingJob):
    """Archive raw records beyond the broker's retention period, for listed topics, wildcard matches or all topics."""

    topics: Sequence[str] = ()
    pattern: str | None = None

    def stages(self) -> dict[str, DataStreamWriter]:
        records = source_topic_stream(
            self.spark, self.source, self.topics, self.pattern
        )
        return {"archive": stream_to_files(records, self.path("records"))}

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.path("records"))


@dataclass(kw_only=True)
class FeedArchiveJob(StreamingJob):
    """Archive change feed events, including duplicate deliveries unless ``distinct`` is set."""

    database: str | None = None
    collections: Sequence[str] = ()
    distinct: bool = False

    def stages(self) -> dict[str, DataStreamWriter]:
        changes = source_change_stream(
            self.spark, self.source, self.database, self.collections
        )
        events = stream_dedup(changes, ["seq"]) if self.distinct else changes
        return {"archive": stream_to_files(events, self.path("events"))}

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.path("events"))


@dataclass(kw_only=True)
class EnvelopeIngestJob(StreamingJob):
    """Ingest the source database's raw change envelopes as a typed change feed, without dropping any records.

    Each event is written to ``events`` exactly once, however late it arrives. Duplicate and malformed records are
    written to ``quarantine`` with their raw value, position and rejection reason.
    """

    topics: Sequence[str] = ()

    def __post_init__(self) -> None:
        self.events = BatchTable(self.spark, self.path("events"))
        self.quarantine = CompactingTable(self.spark, self.path("quarantine"))
        self.landed = KeyedTable(self.spark, self.path("landed"), ["seq"])

    @property
    def feed(self) -> StreamSource:
        """The ingested events as a stream source for downstream change feed jobs."""
        return StreamSource(
            f"{self.events.folder.path}/_batch=*", schema="change_events"
        )

    def stages(self) -> dict[str, DataStreamWriter]:
        validated = validate_envelopes(
            source_topic_stream(self.spark, self.source, self.topics)
        )
        return {"land": stream_fanout(validated, [self._land])}

    def result(self) -> DataFrame:
        return self.events.read()

    def _land(self, validated: DataFrame, batch_id: int) -> None:
        is_accepted = F.col("outcome") == ACCEPTED
        ingested_seqs = self.landed.lookup(
            validated.filter(is_accepted).select("seq"), before=batch_id
        )
        classified = materialize(mark_duplicates(validated, ingested_seqs))
        events = classified.filter(is_accepted).select(
            *EVENT_COLUMNS, "partition_no", "record_offset"
        )
        rejected = classified.filter(~is_accepted).select(
            *CROSS_TOPIC_ORDER, "record_key", "record_value", "outcome"
        )
        rows_by_table = {
            self.events: events,
            self.quarantine: rejected.withColumnRenamed("outcome", "reason"),
        }
        append_split(validated, rows_by_table, batch_id)
        self.landed.upsert(events.select("seq"), batch_id)
