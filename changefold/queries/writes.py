"""Queries that apply write requests to copies of the collections and return the resulting tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.batch.collections import StoredCollection
from changefold.folders import new_work_path
from changefold.functions.documents import as_identifier, parse_document
from changefold.operators import keyed
from changefold.operators.collections import typed_sales, typed_users
from changefold.operators.mutations import EXTRA_FIELDS
from changefold.schema import (
    COLLECTIONS,
    POSITIONS,
    SALES,
    STAMP_FIELDS,
    USERS,
    Collection,
)
from changefold.sources.tables import read_table

_STAMP_COLUMNS = [field.column for field in STAMP_FIELDS]


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pending write requests by ``request_id``."""
    return keyed.dedup_by_key(_read_write_requests(spark, data_dir), ["request_id"])


def apply_write_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply inserts, updates, soft deletes and deletes to the sales collection in request order."""
    sales = _create_stored_collection(spark, data_dir, SALES)
    sales.apply(_read_write_requests(spark, data_dir))
    return typed_sales(sales.read()).select(
        "doc_id", "user_id", "product_id", "price", "quantity", *_STAMP_COLUMNS
    )


def insert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply insert requests to the geolocation collection, rejecting IDs that already exist."""
    positions = _create_stored_collection(spark, data_dir, POSITIONS)
    positions.insert(_read_write_requests(spark, data_dir))
    return positions.read().select(
        "doc_id", "user_id", "city", "country", *_STAMP_COLUMNS
    )


def update_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply partial updates to the user collection and include ``tier``, a field set only by updates."""
    users = _create_stored_collection(spark, data_dir, USERS)
    users.update(_read_write_requests(spark, data_dir))
    tier = as_identifier(parse_document(F.col(EXTRA_FIELDS))["tier"]).alias("tier")
    profiles = typed_users(users.read())
    return profiles.select(
        "doc_id",
        "user_id",
        "score",
        "account_balance",
        "is_active",
        tier,
        *_STAMP_COLUMNS,
    )


def soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the requested documents in the geolocation collection as deleted."""
    positions = _create_stored_collection(spark, data_dir, POSITIONS)
    positions.soft_delete(_read_write_requests(spark, data_dir))
    return positions.read().select("doc_id", "user_id", *_STAMP_COLUMNS)


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested documents from the sales collection by ID and return the remaining documents."""
    sales = _create_stored_collection(spark, data_dir, SALES)
    sales.delete(_read_write_requests(spark, data_dir))
    return sales.read()


def delete_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each collection's ``delete_user`` requests by ``user_id`` and return the remaining documents."""
    remaining_by_collection = {}
    for collection in COLLECTIONS:
        stored_collection = _create_stored_collection(spark, data_dir, collection)
        stored_collection.delete(
            _read_write_requests(spark, data_dir),
            request_type="delete_user",
            key_column="user_id",
        )
        remaining_by_collection[collection.name] = stored_collection.read().select(
            "doc_id", "user_id", "is_deleted"
        )
    return keyed.union_with_tag(remaining_by_collection, "coll_name")


def purge_soft_deleted(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Archive documents soft-deleted for over 30 days and return every document's storage location."""
    locations = {}
    for collection in COLLECTIONS:
        stored_collection = _create_stored_collection(spark, data_dir, collection)
        stored_collection.purge(as_of)
        tables = {
            "collection": stored_collection.read(),
            "archive": stored_collection.archive.read(),
        }
        locations[collection.name] = keyed.union_with_tag(tables, "stored_in").select(
            "doc_id", "doc_time", "stored_in"
        )
    return keyed.union_with_tag(locations, "coll_name")


def _read_write_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "write_requests")


def _create_stored_collection(
    spark: SparkSession, data_dir: str, collection: Collection
) -> StoredCollection:
    snapshot = read_table(spark, data_dir, collection.table)
    return StoredCollection(
        spark, new_work_path(spark, "collections"), collection, snapshot
    )
