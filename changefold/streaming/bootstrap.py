"""Bootstrap from an existing database: load its snapshot, then apply subsequent changes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changefold.functions.documents import with_document, drop_fields
from changefold.functions.nesting import to_json_text
from changefold.operators.collections import to_document_json
from changefold.operators.keyed import union_with_tag
from changefold.operators.records import collection_topic
from changefold.plans.errors import resolve_option
from changefold.schema import COLLECTIONS, DATABASE
from changefold.sources.streams import document_event_stream
from changefold.sources.tables import SCHEMAS, scan_collection
from changefold.streaming.job import StreamingJob, stream_fanout
from changefold.streaming.state import StateTable

# Snapshot rows are treated as inserts that precede every change event.
_SNAPSHOT_SEQ = -(2**63)


@dataclass(kw_only=True)
class IndexBootstrapJob(StreamingJob):
    """Load each collection's index from its snapshot, then apply the change feed, so updates yield full documents.

    ``copies`` maps each collection to its snapshot path. Events may be late, duplicated or out of order.
    """

    copies: Mapping[str, str]
    database: str = DATABASE

    def __post_init__(self) -> None:
        self.state = StateTable(self.spark, self.path("indices"))

    def load(self) -> None:
        """Write the snapshot as the first batch, unless a batch already exists. The indices are then readable."""
        if not self.state.digests.exists():
            snapshot = union_with_tag(
                {name: self._copied(name, path) for name, path in self.copies.items()},
                "coll_name",
            )
            self.state.start_from(
                snapshot.withColumn("db_name", F.lit(self.database)), _SNAPSHOT_SEQ
            )

    def stages(self) -> dict[str, DataStreamWriter]:
        self.load()
        changes = document_event_stream(
            self.spark, self.source, self.database, list(self.copies)
        )
        return {
            "follow": stream_fanout(
                changes, [lambda df, batch_id: self.state.merge(df, batch_id + 1)]
            )
        }

    def result(self) -> DataFrame:
        """Return each ``document`` without ``_id``, and its ``last_seq`` (null if unchanged since the snapshot)."""
        return with_document(self.state.documents(), F.col("document")).select(
            F.lower(collection_topic()).alias("index_name"),
            "doc_id",
            F.nullif("last_seq", F.lit(_SNAPSHOT_SEQ)).alias("last_seq"),
            to_json_text(drop_fields(F.col("document"), ["_id"])).alias("document"),
        )

    def _copied(self, name: str, path: str) -> DataFrame:
        collection = resolve_option(
            name, {coll.name: coll for coll in COLLECTIONS}, "collection"
        )
        df = scan_collection(self.spark, path, SCHEMAS[collection.table])
        return df.select(
            "doc_id", to_document_json(df, collection.fields).alias("document")
        )
