"""Input readers and output columns shared across queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.functions.documents import (
    Field,
    as_boolean,
    as_number,
    field_names,
    extract_fields,
    with_document,
)
from changefold.operators.collections import filter_live, typed_positions, typed_sales
from changefold.schema import DATABASE, USERS
from changefold.sources.streams import select_namespace
from changefold.sources.tables import read_table

# Fields extracted as columns alongside the full document.
PREVIEW_FIELDS = (
    Field("score", "score", as_number),
    Field("quantity", "quantity", as_number),
    Field("is_deleted", "isDeleted", as_boolean),
)


def read_stored_amounts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read stored transactions, pruned to IDs, amount and ``columns`` because deduplication retains every input column."""
    transactions_df = read_table(spark, data_dir, "transaction_docs")
    return transactions_df.select(
        "doc_id", "transaction_id", "transaction_amount", *columns
    )


def read_live_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales as typed rows, excluding soft-deleted documents."""
    return typed_sales(filter_live(read_table(spark, data_dir, "sale_docs")))


def read_live_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid positions, excluding soft-deleted documents."""
    return typed_positions(filter_live(read_table(spark, data_dir, "geo_docs"))).filter(
        "is_valid"
    )


def read_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read change events for the user collection."""
    return select_namespace(
        read_table(spark, data_dir, "change_events"), DATABASE, [USERS.name]
    )


def with_preview(
    df: DataFrame, *columns: str | Column, text: str = "document"
) -> DataFrame:
    """Select ``columns``, then the JSON column named by ``text``, its ``field_names`` and its ``PREVIEW_FIELDS``."""
    parsed = F.col("_parsed")
    return with_document(df, F.col(text), "_parsed").select(
        *columns,
        text,
        field_names(parsed).alias("field_names"),
        *extract_fields(parsed, PREVIEW_FIELDS),
    )
