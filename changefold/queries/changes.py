"""Queries on change feed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.folders import new_work_path
from changefold.functions.documents import (
    as_long,
    as_text,
    field_names,
    join_sorted_names,
    with_document,
)
from changefold.operators import changes
from changefold.operators.envelopes import ACCEPTED
from changefold.operators.keyed import union_by_name
from changefold.schema import COLLECTION_NAMES, DATABASE, DOCUMENT_KEY
from changefold.sources.streams import StreamSource, select_namespace
from changefold.sources.tables import read_table
from changefold.streaming.landing import EnvelopeIngestJob, FeedArchiveJob
from changefold.streaming.watch import ChangeLogJob

_HEADER_COLUMNS = ("seq", *DOCUMENT_KEY, "operation_type", "event_time")


def change_envelope_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw envelopes as typed change events, then read back accepted and quarantined records with their outcomes."""
    source = StreamSource.of_table(data_dir, "change_envelopes")
    job = EnvelopeIngestJob(spark, source, new_work_path(spark, "envelopes")).catch_up()
    payload = F.coalesce("full_document", changes.UPDATED_FIELDS)
    document = F.col("document")
    accepted_df = with_document(job.result(), payload).select(
        "partition_no",
        "record_offset",
        F.lit(ACCEPTED).alias("outcome"),
        "seq",
        "event_time",
        "db_name",
        "coll_name",
        "operation_type",
        "doc_id",
        join_sorted_names(F.col(changes.REMOVED_FIELDS)).alias("removed_names"),
        payload.alias("payload"),
        field_names(document).alias("field_names"),
        as_long(document["userId"]).alias("user_id"),
        as_text(document["timestamp"]).alias("time_text"),
    )
    quarantined_df = job.quarantine.read().select(
        "partition_no", "record_offset", F.col("reason").alias("outcome")
    )
    return union_by_name(accepted_df, quarantined_df)


def match_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered events that contain a full document: inserts and replaces."""
    return changes.match_operation(
        _read_change_events(spark, data_dir), ["insert", "replace"]
    ).select(*_HEADER_COLUMNS, "full_document")


def change_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delivered insert events with their new documents."""
    return changes.select_inserts(_read_change_events(spark, data_dir))


def change_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delivered update events with their updated and removed fields."""
    return changes.select_updates(_read_change_events(spark, data_dir))


def change_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delivered delete events."""
    return changes.select_deletes(_read_change_events(spark, data_dir))


def change_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered events other than inserts, updates and deletes (e.g. replace, drop, rename) with their labels."""
    return changes.select_other_events(_read_change_events(spark, data_dir)).select(
        *_HEADER_COLUMNS, "full_document", "label"
    )


def change_update_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each distinct update into one row per updated or removed field."""
    return changes.explode_updated_fields(_read_change_events(spark, data_dir))


def merge_change_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three collections' feeds separately and union them into one feed tagged by collection."""
    feeds = {
        name: select_namespace(_read_change_events(spark, data_dir), DATABASE, [name])
        for name in COLLECTION_NAMES
    }
    return changes.merge_change_feeds(feeds).select(*_HEADER_COLUMNS)


def source_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three collections' feed to an archive, including redeliveries, and return the archived events."""
    work_dir = new_work_path(spark, "feed-archive")
    job = FeedArchiveJob(
        spark,
        _feed(data_dir),
        work_dir,
        database=DATABASE,
        collections=COLLECTION_NAMES,
    )
    return job.catch_up().result().select(*_HEADER_COLUMNS, "received_at")


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire feed to an archive, deduplicating redelivered events."""
    job = FeedArchiveJob(
        spark, _feed(data_dir), new_work_path(spark, "feed-archive"), distinct=True
    )
    return job.catch_up().result().select(*_HEADER_COLUMNS, "received_at")


def change_watcher_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three collections' audit log: one entry per change, with an operation-specific payload."""
    return (
        ChangeLogJob(spark, _feed(data_dir), new_work_path(spark, "change-log"))
        .catch_up()
        .result()
    )


def sink_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit log headers for all databases. Database-level events use the database name."""
    job = ChangeLogJob(
        spark,
        _feed(data_dir),
        new_work_path(spark, "change-log"),
        database=None,
        collections=(),
    )
    return job.catch_up().result().select("seq", "header", "document_id")


def _read_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_events")


def _feed(data_dir: str) -> StreamSource:
    return StreamSource.of_table(data_dir, "change_events")
