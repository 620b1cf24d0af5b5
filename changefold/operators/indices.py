"""Serving indices: one per lower-cased topic, holding the latest record for each ``_id``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions.documents import Field
from changefold.operators.keyed import get_latest_by_key
from changefold.operators.records import decode_json, parse_documents_with_id
from changefold.schema import CROSS_TOPIC_ORDER, ID_FIELD

INDEX_KEY = ("index_name", "doc_id")


def index_name() -> Column:
    """Return a record's index name. Topics that differ only in case map to the same index."""
    return F.lower("topic").alias("index_name")


def get_index_writes(records: DataFrame) -> DataFrame:
    """Return the indexable records (JSON objects with a string ``_id``) with their index key."""
    return parse_documents_with_id(records).select(
        index_name(), "doc_id", *CROSS_TOPIC_ORDER, "record_value"
    )


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each document in each index, by arrival order."""
    return get_latest_by_key(writes, INDEX_KEY, CROSS_TOPIC_ORDER)


def build_index_catalog(records: DataFrame) -> DataFrame:
    """Summarize each index: counts of documents, superseded writes and unusable records, and the last write time."""
    write_stats = (
        decode_json(records, [ID_FIELD])
        .groupBy(index_name(), "doc_id")
        .agg(F.count("*").alias("n"), F.max("record_time").alias("last_write"))
    )
    has_id = F.col("doc_id").isNotNull()
    return write_stats.groupBy("index_name").agg(
        F.count("doc_id").alias("n_docs"),
        F.sum(F.when(has_id, F.col("n") - 1).otherwise(0)).alias("n_superseded"),
        F.sum(F.when(has_id, 0).otherwise(F.col("n"))).alias("n_unusable"),
        F.max(F.when(has_id, F.col("last_write"))).alias("last_write"),
    )


def reconcile_index(
    records: DataFrame, source: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Compare one topic's index with its typed source collection and return mismatches with both sides' values.

    The status is ``missing`` (source only), ``left_over`` (index only) or ``stale`` (field values differ).
    """
    columns = [field.column for field in fields]
    versions = parse_documents_with_id(records, fields).select(
        "doc_id", *CROSS_TOPIC_ORDER, *columns
    )
    indexed = get_latest_by_key(versions, ["doc_id"], CROSS_TOPIC_ORDER).select(
        "doc_id", F.struct(*columns).alias("index")
    )
    joined = source.select("doc_id", F.struct(*columns).alias("source")).join(
        indexed, "doc_id", "full"
    )
    status = (
        F.when(F.col("index").isNull(), "missing")
        .when(F.col("source").isNull(), "left_over")
        .when(F.col("source") != F.col("index"), "stale")
    )
    values = [
        F.col(side)[column].alias(f"{side}_{column}")
        for column in columns
        for side in ("source", "index")
    ]
    return joined.select("doc_id", status.alias("status"), *values).dropna(
        subset=["status"]
    )
