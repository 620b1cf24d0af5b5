"""Queries that rebuild current state, point-in-time state and version history from the change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.batch.collections import StoredCollection
from changefold.folders import new_work_path
from changefold.functions.documents import (
    Field,
    field_names,
    get_source_names,
    extract_fields,
    with_computed_column,
)
from changefold.functions.nesting import to_json_text
from changefold.operators import history, state
from changefold.operators.collections import typed_sales
from changefold.operators.records import collection_topic
from changefold.queries.common import PREVIEW_FIELDS, read_user_changes, with_preview
from changefold.schema import DATABASE, DOCUMENT_KEY, SALES, USERS
from changefold.sinks.tables import BatchTable
from changefold.sources.streams import StreamSource, select_namespace
from changefold.sources.tables import read_table
from changefold.streaming.state import StateJob, StoreRevenueJob, UserSummaryJob

_PROFILE_FIELDS = tuple(
    USERS.pick("user_id", "score", "account_balance", "is_active", "is_deleted")
)


def materialize_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the change feed as a current-state table partitioned by collection; return one row per field."""
    table = BatchTable(
        spark, new_work_path(spark, "state"), partition_by=["collection"]
    )
    documents = state.materialize_state(read_table(spark, data_dir, "change_events"))
    table.replace(documents.withColumn("collection", collection_topic()))
    return state.explode_state_fields(table.read())


def snapshot_merge_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales snapshot into a table and merge the change feed into it."""
    sales = StoredCollection(
        spark,
        new_work_path(spark, "collections"),
        SALES,
        read_table(spark, data_dir, SALES.table),
    )
    sales.load()
    sales.merge_feed(read_table(spark, data_dir, "change_events"), DATABASE)
    return typed_sales(sales.read()).select(
        "doc_id",
        "product_id",
        "user_id",
        "price",
        "quantity",
        "sale_date",
        "store_location",
        "payment_method",
        "is_deleted",
        "last_seq",
    )


def state_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 3, 8, tzinfo=UTC),
    collection: str = USERS.name,
    fields: Sequence[Field] = _PROFILE_FIELDS,
) -> DataFrame:
    """Return the state of a collection (users by default) as of the given event time."""
    changes = select_namespace(
        read_table(spark, data_dir, "change_events"), DATABASE, [collection]
    )
    documents = state.get_state_as_of(changes, moment, get_source_names(fields))
    return documents.select(
        "doc_id", "last_seq", *extract_fields(F.col("document"), fields)
    )


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a history table of every user document version with its validity interval (SCD Type 2)."""
    table = BatchTable(spark, new_work_path(spark, "history"))
    table.replace(
        history.version_history(
            read_user_changes(spark, data_dir), _PROFILE_FIELDS
        ).drop("db_name", "coll_name")
    )
    return table.read()


def state_diff(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = datetime(2025, 3, 5, tzinfo=UTC),
    later: datetime = datetime(2025, 3, 12, tzinfo=UTC),
) -> DataFrame:
    """Return the documents added, removed or changed between two timestamps, with the fields that differ."""
    return state.compute_state_diff(
        read_table(spark, data_dir, "change_events"), earlier, later
    )


def compact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feed to one net change per document, equivalent to replaying the full feed on any prior state."""
    net_changes = state.compact_changes(read_table(spark, data_dir, "change_events"))
    payload = F.col("set")
    return (
        with_computed_column(
            net_changes,
            "set",
            F.map_filter("patch", lambda _, value: value.isNotNull()),
        )
        .select(
            *DOCUMENT_KEY,
            "net_operation",
            "n_events",
            "last_seq",
            to_json_text(payload).alias("payload"),
            field_names(payload).alias("set_fields"),
            field_names(F.map_filter("patch", lambda _, value: value.isNull())).alias(
                "removed_fields"
            ),
            *extract_fields(payload, PREVIEW_FIELDS),
        )
        .drop("is_deleted")
    )


def document_counts_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored, live and soft-deleted documents per collection at the end of each day."""
    return state.count_documents_over_time(read_table(spark, data_dir, "change_events"))


def stream_materialize_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the current state incrementally in micro-batches and return all documents that still exist."""
    job = StateJob(spark, _feed(data_dir), new_work_path(spark, "state")).catch_up()
    return with_preview(job.result(), *DOCUMENT_KEY, "last_seq")


def stream_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming revenue job and return the count, units and revenue of live sales per store."""
    return (
        StoreRevenueJob(spark, _feed(data_dir), new_work_path(spark, "store-revenue"))
        .catch_up()
        .result()
    )


def stream_multi_collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming summary job over all three collections and return one dashboard row per live user."""
    return (
        UserSummaryJob(spark, _feed(data_dir), new_work_path(spark, "user-summary"))
        .catch_up()
        .result()
    )


def _feed(data_dir: str) -> StreamSource:
    return StreamSource.of_table(data_dir, "change_events")
