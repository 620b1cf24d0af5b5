"""Queries that read, normalize and validate documents in the three collections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.folders import new_work_path
from changefold.operators import collections
from changefold.operators.changes import deduplicate_events, match_operation
from changefold.operators.keyed import union_with_tag
from changefold.schema import (
    COLLECTION_NAMES,
    DATABASE,
    ID_FIELD,
    POSITIONS,
    SALES,
    USERS,
    Collection,
)
from changefold.sinks.files import export_collection
from changefold.sources import tables
from changefold.sources.streams import select_namespace, source_topic_select
from changefold.sources.tables import read_collections, read_table


def collection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact document count per collection, including soft-deleted documents."""
    return collections.collection_counts(read_collections(spark, data_dir))


def random_document(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = COLLECTION_NAMES,
    n: int = 1,
    seed: int | None = 7,
) -> DataFrame:
    """Sample ``n`` random documents from each named collection."""
    collection_dfs = read_collections(spark, data_dir)
    columns = ["doc_id", "user_id", "doc_time", "is_deleted"]
    samples = {
        name: collections.random_sample(collection_dfs[name].select(*columns), n, seed)
        for name in names
    }
    return union_with_tag(samples, "coll_name")


def random_sample(
    spark: SparkSession, data_dir: str, n: int = 25, seed: int | None = 7
) -> DataFrame:
    """Return a random sample of full sales documents for data exploration."""
    return collections.random_sample(read_table(spark, data_dir, SALES.table), n, seed)


def filter_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales documents that are not soft-deleted."""
    return collections.filter_live(read_table(spark, data_dir, SALES.table))


def limit_live(spark: SparkSession, data_dir: str, batch_size: int = 10) -> DataFrame:
    """Return each collection's next batch of live documents to update or delete."""
    batches = {
        name: collections.limit_live(documents_df, batch_size).select(
            "doc_id", "user_id", "doc_time", "doc_action"
        )
        for name, documents_df in read_collections(spark, data_dir).items()
    }
    return union_with_tag(batches, "coll_name")


def scan_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every user document with all of its columns."""
    return read_table(spark, data_dir, USERS.table)


def scan_collection_files(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    file_format: str = "json",
) -> DataFrame:
    """Export the sales collection to files and read it back with its declared schema."""
    path = path or new_work_path(spark, "export")
    export_collection(read_table(spark, data_dir, SALES.table), path, file_format)
    return tables.scan_collection(spark, path, tables.SCHEMAS[SALES.table], file_format)


def normalize_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each document on the user topic to a typed row, regardless of producer."""
    return _read_typed_topic(spark, data_dir, USERS).drop(
        "doc_time", "is_updated", "doc_action"
    )


def normalize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each document on the geolocation topic to one numeric position, regardless of producer."""
    return collections.typed_positions(
        _read_typed_topic(spark, data_dir, POSITIONS)
    ).select(
        "partition_no",
        "record_offset",
        "doc_id",
        "user_id",
        "longitude",
        "latitude",
        "city",
        "country",
        "doc_time",
    )


def normalize_geolocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one numeric position per stored geolocation document, preferring updated coordinates to the originals."""
    positions_df = collections.typed_positions(
        read_table(spark, data_dir, POSITIONS.table)
    )
    return positions_df.select(
        "doc_id", "user_id", "longitude", "latitude", "is_valid", "city", "country"
    )


def normalize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each sales insert in the change feed to a typed row with exact decimal amounts."""
    sales_df = select_namespace(
        read_table(spark, data_dir, "change_events"), collections=[SALES.name]
    )
    inserts_df = deduplicate_events(match_operation(sales_df, ["insert"]))
    passthrough_cols = ["seq", "db_name", "doc_id"]
    return collections.normalize_documents(
        inserts_df, F.col("full_document"), SALES.fields, passthrough_cols
    ).select(
        *passthrough_cols,
        "product_id",
        "user_id",
        "price",
        "quantity",
        collections.sale_amount().alias("amount"),
        "sale_date",
        "store_location",
        "payment_method",
    )


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document field that is missing or outside the range expected from its producer."""
    return collections.validate_documents(read_collections(spark, data_dir))


def _read_typed_topic(
    spark: SparkSession, data_dir: str, collection: Collection
) -> DataFrame:
    records_df = source_topic_select(
        read_table(spark, data_dir, "document_records"),
        [f"{DATABASE}.{collection.name}"],
    )
    fields = [ID_FIELD, *collection.fields]
    return collections.normalize_documents(
        records_df, F.col("record_value"), fields, ["partition_no", "record_offset"]
    )
