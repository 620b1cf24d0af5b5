"""Connector jobs and individual transforms that move data from the change feed to topics and indices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.folders import new_work_path
from changefold.functions.documents import as_text, field_names, parse_document
from changefold.operators import records
from changefold.operators.indices import INDEX_KEY, index_name
from changefold.plans import chains
from changefold.queries.common import PREVIEW_FIELDS, with_preview
from changefold.schema import COLLECTION_NAMES, COLLECTIONS, CROSS_TOPIC_ORDER, DATABASE
from changefold.sinks import serving
from changefold.sinks.tables import BatchTable
from changefold.sources import streams
from changefold.sources.streams import StreamSource
from changefold.sources.tables import read_table, table_path
from changefold.streaming.bootstrap import IndexBootstrapJob
from changefold.streaming.connectors import (
    AuditedIndexSinkJob,
    CaptureJob,
    ChainedCaptureJob,
    FeedToIndexJob,
    IndexSinkJob,
)
from changefold.streaming.landing import TopicArchiveJob

# Capture only inserts from the sample collection, tag them with a constant and key them by the "hello" field.
SAMPLE_TAG = {"fullDocument.travel": "MongoDB Kafka Connector"}
TAGGED_INSERT_STEPS = (
    {"step": "match_operation", "operations": ["insert"]},
    {"step": "require_field", "field": "_id", "key_type": "text"},
    {"step": "add_fields", "fields": SAMPLE_TAG},
    {"step": "unwrap_full_document"},
    *chains.key_by("hello", "text"),
)
# Add the same tag to inserted and updated full documents and key them by user ID. Profiles go to a dedicated topic.
KEY_BY_USER_STEPS = (
    {"step": "match_operation", "operations": ["insert", "update"]},
    {"step": "add_fields", "fields": SAMPLE_TAG},
    *chains.key_by("userId", "integer"),
)
USER_TOPICS = records.TopicNames(
    prefix="mongo", namespace_map={"mass.dummyuser": "profiles", "*": "mass"}
)

_OFFSET_COLUMNS = ("topic", "partition_no", "record_offset")
_PREVIEW_COLUMNS = [field.column for field in PREVIEW_FIELDS]


def change_capture_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full document after each change to the three collections and return the topic records."""
    job = CaptureJob(spark, _feed(data_dir), new_work_path(spark, "capture")).catch_up()
    return with_preview(job.result(), "seq", "topic", "record_key", text="record_value")


def index_sink_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the three collection topics into indices by ``_id`` and return the indexed documents."""
    topics = [f"{DATABASE}.{name}" for name in COLLECTION_NAMES]
    job = IndexSinkJob(
        spark, _get_topic_source(data_dir), new_work_path(spark, "index"), topics=topics
    ).catch_up()
    return with_preview(
        job.result(), "index_name", "doc_id", "partition_no", "record_offset"
    )


def wildcard_sink_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all topics matching ``quickstart.*`` and return the indexed documents."""
    job = IndexSinkJob(
        spark,
        _get_topic_source(data_dir),
        new_work_path(spark, "index"),
        pattern="quickstart.*",
    ).catch_up()
    return with_preview(job.result(), "index_name", "doc_id", *_OFFSET_COLUMNS).drop(
        *_PREVIEW_COLUMNS
    )


def change_feed_to_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture, publish and index changes to the three collections in one job and return the indexed documents."""
    job = FeedToIndexJob(
        spark, _feed(data_dir), new_work_path(spark, "feed-to-index")
    ).catch_up()
    return with_preview(
        job.result(), "index_name", "doc_id", F.col("seq").alias("last_seq")
    )


def index_delete_propagation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture and index changes, propagating deletes as tombstones, and return the remaining documents."""
    job = FeedToIndexJob(
        spark, _feed(data_dir), new_work_path(spark, "feed-to-index"), tombstones=True
    ).catch_up()
    return job.result().select("index_name", "doc_id", F.col("seq").alias("last_seq"))


def tagged_insert_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and index the sample collection using ``TAGGED_INSERT_STEPS`` and return the indexed documents."""
    job = ChainedCaptureJob(
        spark,
        _feed(data_dir),
        new_work_path(spark, "tagged-inserts"),
        database="quickstart",
        collections=["sampleData"],
        chain=TAGGED_INSERT_STEPS,
    ).catch_up()
    return with_preview(
        job.result(), "index_name", "doc_id", "seq", "topic_key", _travel_column()
    ).drop(*_PREVIEW_COLUMNS)


def user_keyed_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index reconstructed documents by user ID and return the latest document per index and user.

    Documents are transformed with ``KEY_BY_USER_STEPS`` and published to ``USER_TOPICS``.
    """
    job = FeedToIndexJob(
        spark,
        _feed(data_dir),
        new_work_path(spark, "user-keyed"),
        database=None,
        collections=(),
        stamp_id=False,
        chain=KEY_BY_USER_STEPS,
        topic_names=USER_TOPICS,
        index_chain=[chains.DROP_ID_STEP],
    ).catch_up()
    records_by_key = job.topics.read().groupBy(
        index_name(), F.col("record_key").alias("doc_id")
    )
    key_summary_df = records_by_key.agg(
        F.count("*").alias("n_records"), F.max_by("source_id", "seq").alias("source_id")
    )
    return with_preview(
        job.result().join(key_summary_df, list(INDEX_KEY)),
        "index_name",
        F.col("doc_id").cast("bigint").alias("user_id"),
        "n_records",
        "seq",
        F.col("source_id").alias("doc_id"),
        _travel_column(),
    ).drop("is_deleted")


def index_bootstrap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap indices from collection snapshots, apply the change feed and return the indexed documents."""
    snapshot_paths = {
        collection.name: table_path(data_dir, collection.table)
        for collection in COLLECTIONS
    }
    job = IndexBootstrapJob(
        spark, _feed(data_dir), new_work_path(spark, "bootstrap"), copies=snapshot_paths
    ).catch_up()
    return with_preview(job.result(), "index_name", "doc_id", "last_seq")


def index_sink_dead_letter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all topics, logging invalid records as dead letters, and return the outcome of each record."""
    return (
        AuditedIndexSinkJob(
            spark, _get_topic_source(data_dir), new_work_path(spark, "index")
        )
        .catch_up()
        .outcomes()
    )


def source_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the sales topic, archive its raw records and return the archive."""
    job = TopicArchiveJob(
        spark,
        _get_topic_source(data_dir),
        new_work_path(spark, "archive"),
        topics=[f"{DATABASE}.sales"],
    )
    return job.catch_up().result()


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all document topics, then restart from the checkpoint. Each record is archived exactly once."""
    work_path = new_work_path(spark, "archive")
    TopicArchiveJob(spark, _get_topic_source(data_dir), work_path).catch_up()
    return (
        TopicArchiveJob(spark, _get_topic_source(data_dir), work_path)
        .catch_up()
        .result()
    )


def source_topic_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales topic records of all databases, selected with a wildcard pattern."""
    return streams.source_topic_select(
        read_table(spark, data_dir, "document_records"), pattern="*.sales"
    )


def sink_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full documents from change events, including redeliveries, and return the topic records."""
    topic_table = serving.topic_table(spark, new_work_path(spark, "topics"))
    unwrapped_df = records.unwrap_full_document(_read_parsed_changes(spark, data_dir))
    serving.sink_topic_publish(
        records.encode_records(unwrapped_df), topic_table, batch_id=0
    )
    return topic_table.read().select("seq", "topic", "record_key", "record_value")


def sink_index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all topic documents to their indices without IDs, retaining every version, and return them."""
    index_table = BatchTable(
        spark, new_work_path(spark, "index"), partition_by=["index_name"]
    )
    documents_df = _read_documents(spark, data_dir).select(
        index_name(), "record_time", F.col("record_value").alias("document")
    )
    serving.sink_index_append(documents_df, index_table, batch_id=0)
    return index_table.read()


def sink_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all topics into indices in one batch and return each document's latest topic, partition and offset."""
    index_table = serving.index_table(
        spark, new_work_path(spark, "index"), CROSS_TOPIC_ORDER
    )
    serving.sink_index_upsert(
        read_table(spark, data_dir, "document_records"), index_table, batch_id=0
    )
    return index_table.read().select("index_name", "doc_id", *_OFFSET_COLUMNS)


def add_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all change events, adding ``SAMPLE_TAG`` to the document where one is present."""
    tagged_df = records.add_fields(_read_parsed_changes(spark, data_dir), SAMPLE_TAG)
    return _select_with_field_names(
        tagged_df,
        "seq",
        "operation_type",
        as_text(F.col("document")["travel"]).alias("travel"),
    )


def unwrap_full_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic, key and field names of each full document in the change feed."""
    return _select_with_field_names(
        records.unwrap_full_document(_read_parsed_changes(spark, data_dir)),
        "seq",
        "topic",
        "record_key",
    )


def value_to_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key each document record with an object containing its ``_id``."""
    keyed_df = records.value_to_key(_read_documents(spark, data_dir), ["_id"])
    return records.encode_records(keyed_df).select(*_OFFSET_COLUMNS, "record_key")


def extract_key_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key each document record with its ``_id`` as a plain string."""
    keyed_df = records.value_to_key(_read_documents(spark, data_dir), ["_id"])
    return records.extract_key_field(keyed_df, "_id", "text").select(
        *_OFFSET_COLUMNS, "record_key"
    )


def exclude_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ``_id`` from each document record and return the remaining field names."""
    return _select_with_field_names(
        records.exclude_fields(_read_documents(spark, data_dir), ["_id"]),
        *_OFFSET_COLUMNS,
    )


def transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default index transform chain and return each document record's key and field names."""
    return _select_with_field_names(
        chains.transform_chain(
            _read_documents(spark, data_dir), chains.INDEX_BY_ID_STEPS
        ),
        *_OFFSET_COLUMNS,
        "record_key",
    )


def _feed(data_dir: str) -> StreamSource:
    return StreamSource.of_table(data_dir, "change_events")


def _get_topic_source(data_dir: str) -> StreamSource:
    return StreamSource.of_table(data_dir, "document_records")


def _read_parsed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_envelopes(read_table(spark, data_dir, "change_events"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_record_documents(
        read_table(spark, data_dir, "document_records")
    )


def _travel_column() -> Column:
    return as_text(parse_document(F.col("document"))["travel"]).alias("travel")


def _select_with_field_names(df: DataFrame, *columns: str | Column) -> DataFrame:
    return df.select(*columns, field_names(F.col("document")).alias("field_names"))
