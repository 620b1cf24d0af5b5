"""Streaming readers for topics and change feeds, backed by Kafka or files."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.operators.changes import filter_document_events
from changefold.operators.envelopes import decode_change_events
from changefold.session import prepare_session
from changefold.sources.tables import SCHEMAS, table_path

# Maps the columns of Spark's Kafka source to this library's column names.
_KAFKA_COLUMN_MAPPING = {
    "key": "record_key",
    "value": "record_value",
    "partition": "partition_no",
    "offset": "record_offset",
    "timestamp": "record_time",
}


@dataclass(frozen=True)
class StreamSource:
    """Source configuration for ``spark.readStream``.

    ``options`` sets the start position and batch size, such as ``startingOffsets`` and
    ``maxOffsetsPerTrigger`` for Kafka or ``maxFilesPerTrigger`` for files. File formats require a
    ``schema``: either a DDL string or the name of a stored table with the same schema.
    """

    path: str | None = None
    schema: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of_table(cls, data_dir: str, name: str) -> StreamSource:
        """Create a source that streams the rows of a stored table."""
        return cls.of_path(table_path(data_dir, name), name)

    @classmethod
    def of_path(cls, path: str, schema: str, **options: str) -> StreamSource:
        """Create a source for a Parquet file or directory, including files added later."""
        # File streams require a directory or glob; the braces form a glob that also matches a single file.
        parent, slash, name = path.rstrip("/").rpartition("/")
        return cls(f"{parent}{slash}{{{name}}}", schema, options=options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Open the stream, renaming Kafka columns to match stored topic records."""
        schema = SCHEMAS.get(self.schema, self.schema)
        df = prepare_session(spark).readStream.load(
            self.path, self.format, schema, **self.options
        )
        return df.withColumnsRenamed(_KAFKA_COLUMN_MAPPING)


def source_topic_stream(
    spark: SparkSession,
    source: StreamSource,
    topics: Sequence[str] = (),
    pattern: str | None = None,
) -> DataFrame:
    """Subscribe to the listed topics, to topics matching a wildcard, or to all topics in the source."""
    if source.format == "kafka" and (topics or pattern):
        subscription = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": _wildcard_to_regex(pattern)}
        )
        source = replace(source, options={**source.options, **subscription})
    return source_topic_select(source.read(spark), topics, pattern)


def source_topic_select(
    records: DataFrame, topics: Sequence[str] = (), pattern: str | None = None
) -> DataFrame:
    """Filter records by a list of topics or by a wildcard pattern in which ``*`` matches any string."""
    if topics and pattern:
        raise ValueError("give either a list of topics or a pattern, not both")
    if topics:
        return records.filter(F.col("topic").isin(list(topics)))
    if pattern:
        # Filter on the literal prefix separately, so that predicate pushdown can skip files.
        prefix = pattern.partition("*")[0]
        return records.filter(
            F.col("topic").startswith(prefix)
            & F.col("topic").rlike(_wildcard_to_regex(pattern))
        )
    return records


def source_change_stream(
    spark: SparkSession,
    source: StreamSource,
    database: str | None = None,
    collections: Sequence[str] = (),
) -> DataFrame:
    """Open the change feed of a database's collections, decoding the events if the source holds topic records."""
    df = source.read(spark)
    changes = decode_change_events(df) if "record_value" in df.columns else df
    return select_namespace(changes, database, collections)


def document_event_stream(
    spark: SparkSession,
    source: StreamSource,
    database: str | None = None,
    collections: Sequence[str] = (),
) -> DataFrame:
    """Stream the document-level events of a change feed, with only the columns needed to replay them."""
    changes = source_change_stream(spark, source, database, collections)
    return filter_document_events(changes).drop("event_time", "received_at")


def select_namespace(
    changes: DataFrame, database: str | None = None, collections: Sequence[str] = ()
) -> DataFrame:
    """Filter change events by database and collections. An omitted argument applies no filter."""
    if database is not None:
        changes = changes.filter(F.col("db_name") == database)
    if collections:
        changes = changes.filter(F.col("coll_name").isin(list(collections)))
    return changes


def _wildcard_to_regex(wildcard: str) -> str:
    return "(?s)^" + ".*".join(map(re.escape, wildcard.split("*"))) + r"\z"
