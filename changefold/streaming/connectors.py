"""Streaming jobs that publish change feed documents to topics and upsert topic records into serving indices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from changefold.folders import materialize
from changefold.functions.documents import (
    parse_document,
    with_computed_column,
    with_document,
    with_field,
)
from changefold.operators.history import document_versions, measure_histories
from changefold.operators.keyed import lookup_join, union_by_name
from changefold.operators.records import (
    TopicNames,
    document_key_text,
    encode_records,
    parse_envelopes,
)
from changefold.plans.chains import INDEX_BY_ID_STEPS, Step, transform_chain
from changefold.schema import (
    COLLECTION_NAMES,
    CROSS_TOPIC_ORDER,
    DATABASE,
    DOCUMENT_KEY,
)
from changefold.sinks.serving import (
    PUBLISHED_RECORD_SCHEMA,
    MirrorSink,
    index_table,
    validate_index_records,
    sink_index_upsert,
    sink_topic_publish,
    topic_table,
)
from changefold.sinks.tables import (
    BatchTable,
    CompactingTable,
    KeyedTable,
    append_split,
)
from changefold.sources.streams import (
    document_event_stream,
    source_change_stream,
    source_topic_stream,
)
from changefold.streaming.dedup import stream_dedup
from changefold.streaming.job import StreamingJob, stream_fanout, stream_into
from changefold.streaming.state import StateTable

_OUT_OF_ORDER_EVENT_SCHEMA = "seq bigint, db_name string, coll_name string, doc_id string, operation_type string, last_seq bigint"
_RECORD_POSITION_COLUMNS = ["topic", "partition_no", "record_offset"]


@dataclass(kw_only=True)
class CaptureJob(StreamingJob):
    """Publish each changed document in full, without its envelope, to its collection's topic.

    Update events contain only the changed fields, so the job stores each document in ``state``. Deletes are
    skipped, or published as null-valued records if ``tombstones`` is set. If ``stamp_id`` is set, the published
    ``_id`` is always the event's ``doc_id``. Full documents are transformed by ``chain``; any left without a key
    are written to ``unkeyed`` instead of a topic. If ``database`` is None and ``collections`` is empty, all
    databases and collections are captured.

    Out-of-order events (late or duplicate relative to an earlier batch) are logged in ``overtaken`` and still
    merged into the state. If that changes a document, its latest version is republished as a later revision.
    """

    database: str | None = DATABASE
    collections: Sequence[str] = COLLECTION_NAMES
    chain: Sequence[Step] = ()
    topic_names: TopicNames = TopicNames()
    topics_path: str | None = None
    topic_mirror: MirrorSink | None = None
    stamp_id: bool = False
    tombstones: bool = False

    def __post_init__(self) -> None:
        self.topics = topic_table(self.spark, self.topics_path or self.path("topics"))
        self.state = StateTable(self.spark, self.path("state"))
        self.overtaken = CompactingTable(
            self.spark, self.path("overtaken"), blank_schema=_OUT_OF_ORDER_EVENT_SCHEMA
        )
        self.unkeyed = CompactingTable(
            self.spark, self.path("unkeyed"), blank_schema=PUBLISHED_RECORD_SCHEMA
        )

    def stages(self) -> dict[str, DataStreamWriter]:
        changes = document_event_stream(
            self.spark, self.source, self.database, self.collections
        )
        return {"capture": stream_fanout(changes, [self._capture])}

    def result(self) -> DataFrame:
        return self.topics.read()

    def _capture(self, changes: DataFrame, batch_id: int) -> None:
        history_sizes = measure_histories(changes)
        base_state = self.state.merge(changes, batch_id, history_sizes).before
        if base_state is None:
            self._publish(document_versions(changes, sizes=history_sizes), batch_id)
            return
        joined = lookup_join(
            changes, base_state.select(*DOCUMENT_KEY, "last_seq"), DOCUMENT_KEY
        )
        is_late = (F.col("seq") <= F.col("last_seq")).eqNullSafe(True)
        late_events = materialize(joined.filter(is_late))
        corrections = None
        if not late_events.isEmpty():
            self.overtaken.append(
                late_events.select("seq", *DOCUMENT_KEY, "operation_type", "last_seq"),
                batch_id,
            )
            corrected_state = materialize(self.state.folded(late_events, base_state))
            changes = joined.filter(~is_late)
            corrections = _get_corrected_documents(base_state, corrected_state)
            base_state = corrected_state
            history_sizes = measure_histories(changes)
        base_versions = base_state.select(
            *DOCUMENT_KEY,
            F.col("last_seq").alias("seq"),
            F.col("base_document").alias("document"),
        )
        self._publish(
            union_by_name(
                document_versions(changes, base_versions, history_sizes), corrections
            ),
            batch_id,
        )

    def _publish(self, versions: DataFrame, batch_id: int) -> None:
        if not self.tombstones:
            versions = versions.filter(F.col("document").isNotNull())
        if self.stamp_id:
            doc_id = F.col("doc_id").cast("variant")
            versions = with_computed_column(
                versions, "document", with_field(F.col("document"), ["_id"], doc_id)
            )
        routed = versions.withColumns(
            {"topic": self.topic_names.topic(), "record_key": document_key_text()}
        )
        records = encode_records(transform_chain(routed, self.chain))
        sink_topic_publish(
            records,
            self.topics,
            batch_id,
            self.topic_mirror,
            self.unkeyed if self.chain else None,
        )


@dataclass(kw_only=True)
class _IndexingJob(StreamingJob):
    """Base job whose final stage applies ``index_chain`` and upserts into indices, ordered by ``record_order``."""

    record_order: ClassVar[tuple[str, ...]] = ("seq", "revision")
    index_chain: Sequence[Step] = INDEX_BY_ID_STEPS
    index_mirror: MirrorSink | None = None
    tombstones: bool = False

    @cached_property
    def indices(self) -> KeyedTable:
        return index_table(self.spark, self.path("indices"), self.record_order)

    def result(self) -> DataFrame:
        return self.indices.read()

    def _indexing(self, records: DataFrame) -> DataStreamWriter:
        return stream_into(records, self._upsert)

    def _upsert(self, records: DataFrame, batch_id: int) -> bool:
        return sink_index_upsert(
            records,
            self.indices,
            batch_id,
            self.index_chain,
            self.index_mirror,
            self.tombstones,
        )


@dataclass(kw_only=True)
class IndexSinkJob(_IndexingJob):
    """Upsert documents from the listed topics, or topics matching a wildcard, into one index per topic.

    Each index is created on its topic's first valid record. Records may arrive in any order.
    """

    record_order = CROSS_TOPIC_ORDER
    topics: Sequence[str] = ()
    pattern: str | None = None

    def stages(self) -> dict[str, DataStreamWriter]:
        records = source_topic_stream(
            self.spark, self.source, self.topics, self.pattern
        )
        return {"index": self._indexing(records)}


@dataclass(kw_only=True)
class AuditedIndexSinkJob(IndexSinkJob):
    """Index documents and log every record to ``accepted``, or to ``dead_letters`` with a rejection reason."""

    def __post_init__(self) -> None:
        self.accepted = CompactingTable(self.spark, self.path("accepted"))
        self.dead_letters = CompactingTable(self.spark, self.path("dead_letters"))

    def outcomes(self) -> DataFrame:
        """Return each record's outcome: ``indexed``, ``superseded``, or its dead-letter reason and raw value."""
        indexed = self.result().select(
            *_RECORD_POSITION_COLUMNS, F.lit("indexed").alias("outcome")
        )
        accepted = (
            self.accepted.read()
            .join(indexed, _RECORD_POSITION_COLUMNS, "left")
            .fillna({"outcome": "superseded"})
        )
        outcomes = union_by_name(
            accepted, self.dead_letters.read().withColumnRenamed("reason", "outcome")
        )
        return outcomes.select(
            *_RECORD_POSITION_COLUMNS, "index_name", "outcome", "doc_id", "raw_value"
        )

    def _indexing(self, records: DataFrame) -> DataStreamWriter:
        return stream_fanout(records, [self._upsert, self._account])

    def _account(self, records: DataFrame, batch_id: int) -> None:
        validated = validate_index_records(records, self.index_chain)
        rows_by_table = {
            self.dead_letters: validated.filter("reason IS NOT NULL").drop("doc_id"),
            self.accepted: validated.filter("reason IS NULL").drop(
                "reason", "raw_value"
            ),
        }
        append_split(records, rows_by_table, batch_id)


@dataclass(kw_only=True)
class FeedToIndexJob(_IndexingJob, CaptureJob):
    """Capture and index changes in one job. Deleted documents stay indexed unless ``tombstones`` is set."""

    stamp_id: bool = True

    def stages(self) -> dict[str, DataStreamWriter]:
        return {**super().stages(), "index": self._indexing(_subscribe(self.topics))}


@dataclass(kw_only=True)
class ChainedCaptureJob(_IndexingJob):
    """Apply a configured transform chain to change events, then publish and index the results.

    Unlike ``CaptureJob``, this job sees only the documents included in the events themselves.
    """

    database: str
    collections: Sequence[str]
    chain: Sequence[Step]
    topic_mirror: MirrorSink | None = None

    def __post_init__(self) -> None:
        self.topics = topic_table(self.spark, self.path("topics"))

    def stages(self) -> dict[str, DataStreamWriter]:
        changes = source_change_stream(
            self.spark, self.source, self.database, self.collections
        )
        records = stream_dedup(
            encode_records(transform_chain(parse_envelopes(changes), self.chain)),
            ["seq"],
        )
        return {
            "capture": stream_into(records, self._publish),
            "index": self._indexing(_subscribe(self.topics)),
        }

    def _publish(self, records: DataFrame, batch_id: int) -> bool:
        return sink_topic_publish(records, self.topics, batch_id, self.topic_mirror)


def _get_corrected_documents(
    base_state: DataFrame, corrected_state: DataFrame
) -> DataFrame:
    """Return the latest version of each document whose content differs between two sets of ``StateTable`` rows."""
    old_doc = F.col("was")
    new_doc = F.col("base_document")
    joined = corrected_state.join(
        base_state.select(*DOCUMENT_KEY, new_doc.alias("was")), list(DOCUMENT_KEY)
    )
    old_normalized, new_normalized = (
        F.to_json(F.to_variant_object(parse_document(doc)))
        for doc in (old_doc, new_doc)
    )
    changed = joined.filter(
        ~old_doc.eqNullSafe(new_doc) & ~old_normalized.eqNullSafe(new_normalized)
    )
    operation = (
        F.when(new_doc.isNull(), "delete")
        .when(old_doc.isNull(), "insert")
        .otherwise("update")
    )
    return with_document(changed, new_doc).select(
        *DOCUMENT_KEY,
        F.col("last_seq").alias("seq"),
        operation.alias("operation_type"),
        "document",
    )


def _subscribe(topics: BatchTable) -> DataFrame:
    return topics.read_stream(StructType.fromDDL(PUBLISHED_RECORD_SCHEMA))
