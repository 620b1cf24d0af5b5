"""Queries on the serving indices and their document schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.batch.evolving import EvolvingTable
from changefold.batch.indices import IndexBatchTable
from changefold.folders import materialize, new_work_path
from changefold.functions.documents import (
    as_instant,
    as_long,
    as_money,
    as_text,
    with_document,
)
from changefold.operators import exports, indices, schemas
from changefold.operators.collections import typed_sales
from changefold.schema import DATABASE, SALES
from changefold.sinks.files import export_json_lines
from changefold.sources.streams import source_topic_select
from changefold.sources.tables import read_table

_SALES_TOPIC = f"{DATABASE}.{SALES.name}"


def index_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the indices built from the topics, with counts of documents, superseded writes and invalid records."""
    return indices.build_index_catalog(_read_document_records(spark, data_dir))


def index_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the indices as daily batches, compact them and report the records and bytes retained per batch."""
    batch_table = IndexBatchTable(spark, new_work_path(spark, "index-batches"))
    batch_table.add(_read_document_records(spark, data_dir))
    return batch_table.compact()


def index_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales index entries that are missing, orphaned, or have a stale price, quantity or soft-delete flag."""
    return indices.reconcile_index(
        source_topic_select(_read_document_records(spark, data_dir), [_SALES_TOPIC]),
        typed_sales(read_table(spark, data_dir, SALES.table)),
        SALES.pick("price", "quantity", "is_deleted"),
    )


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a merged schema for each topic from the values in all of its documents."""
    return schemas.infer_schema(_read_document_records(spark, data_dir))


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the sales topic to a table in daily batches with schema evolution and profile the final columns."""
    table = EvolvingTable(spark, new_work_path(spark, "evolving"))
    table.append_days(
        source_topic_select(_read_document_records(spark, data_dir), [_SALES_TOPIC])
    )
    return table.column_profile()


def describe_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's field paths, including nested paths, with their types and document counts."""
    return schemas.describe_mapping(
        indices.get_latest_writes(
            indices.get_index_writes(_read_document_records(spark, data_dir))
        )
    )


def schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift as registry-style schema versions per topic, numbered by first appearance."""
    return schemas.infer_schema_versions(_read_document_records(spark, data_dir))


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that a dynamically mapped index would reject because the field was first mapped to another type."""
    return schemas.find_mapping_conflicts(_read_document_records(spark, data_dir))


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string field to identify candidates for filters and dimensions."""
    return schemas.approx_field_cardinality(_read_document_records(spark, data_dir))


def simplify_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each parseable export line to plain JSON and count the type wrappers replaced."""
    return exports.simplify_json(read_table(spark, data_dir, "export_lines")).drop(
        "line_text"
    )


def simplify_json_export(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export plain JSON Lines partitioned by collection and return the documents with their main fields."""
    simplified_df = materialize(simplify_json(spark, data_dir))
    export_json_lines(
        simplified_df, "plain_text", path or new_work_path(spark, "plain-export")
    )
    document = F.col("document")
    amount = document[
        F.when(F.col("coll_name") == SALES.name, "price").otherwise("accountBalance")
    ]
    return with_document(simplified_df, F.col("plain_text")).select(
        "line_id",
        "coll_name",
        F.col("plain_text").alias("document"),
        "n_unwrapped",
        as_text(document["_id"]).alias("doc_id"),
        as_long(document["userId"]).alias("user_id"),
        as_instant(document["timestamp"]).alias("doc_time"),
        as_money(amount).alias("amount"),
    )


def _read_document_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "document_records")
