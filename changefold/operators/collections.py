"""Queries over the replicated collections: soft-delete filtering, counts, sampling, type conversion and validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions.documents import (
    Field,
    get_source_names,
    filter_json_objects,
    extract_fields,
)
from changefold.functions.numbers import (
    MONEY_TOTAL_TYPE,
    is_finite,
    read_money,
    read_number,
)
from changefold.functions.places import is_valid_coordinate
from changefold.functions.times import format_iso_timestamp
from changefold.operators.keyed import union_with_tag
from changefold.schema import POSITIONS, SALES, USERS

# Inclusive ranges that producers are expected to respect; None only requires a value to be present.
VALID_RANGES: dict[str, dict[str, tuple[float, float] | None]] = {
    USERS.name: {
        "user_id": None,
        "score": (0, 100),
        "age": (18, 70),
        "account_balance": (100, 10000),
    },
    POSITIONS.name: {"user_id": None, "longitude": (-180, 180), "latitude": (-90, 90)},
    SALES.name: {"user_id": None, "price": (10, 1000), "quantity": (1, 10)},
}


def to_document_json(rows: DataFrame, fields: Sequence[Field]) -> Column:
    """Serialize a row to the store's JSON document format, omitting ``_id``, nulls and non-finite numbers."""

    def encode_value(value: Column, dtype: str) -> Column:
        if dtype == "timestamp":
            is_whole_ms = F.unix_micros(value) % 1000 == 0
            return F.when(is_whole_ms, format_iso_timestamp(value)).when(
                ~is_whole_ms, format_iso_timestamp(value, fraction_digits=6)
            )
        return F.when(is_finite(value), value) if dtype == "double" else value

    dtypes = dict(rows.dtypes)
    json_fields = (
        encode_value(F.col(field.column), dtypes[field.column]).alias(field.name)
        for field in fields
    )
    return F.to_json(F.struct(*json_fields), {"ignoreNullFields": "true"})


def is_live() -> Column:
    """Return whether ``is_deleted`` is false. A null flag counts as not live, and ``doc_action`` is ignored."""
    return F.col("is_deleted").eqNullSafe(False)


def filter_live(documents: DataFrame) -> DataFrame:
    """Return the documents that are not soft-deleted."""
    return documents.filter(is_live())


def limit_live(documents: DataFrame, n: int) -> DataFrame:
    """Return the next batch of up to ``n`` live documents, lowest ids first so that the result is deterministic."""
    return filter_live(documents).orderBy("doc_id").limit(n)


def random_sample(
    documents: DataFrame, n: int = 1, seed: int | None = None
) -> DataFrame:
    """Sample ``n`` documents uniformly. For a given seed, the sample depends only on the ids, not on data layout."""
    sort_key = (
        F.rand() if seed is None else F.xxhash64(F.lit(seed).cast("bigint"), "doc_id")
    )
    return documents.orderBy(sort_key, "doc_id").limit(n)


def collection_counts(collections: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact ``n_documents`` per collection, including soft-deleted ones. Empty collections report 0."""
    counts = {
        name: documents.agg(F.count("*").alias("n_documents"))
        for name, documents in collections.items()
    }
    return union_with_tag(counts, "coll_name")


def normalize_documents(
    rows: DataFrame, text: Column, fields: Sequence[Field], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and typed ``fields`` for the rows whose ``text`` is a JSON object.

    Numbers parse to the same values whether producers write them as JSON strings or JSON numbers.
    """
    return filter_json_objects(rows, text, get_source_names(fields)).select(
        *keep, *extract_fields(F.col("document"), fields)
    )


def sale_amount() -> Column:
    """Return the exact product of a typed sale's price and quantity, or null if either is null."""
    return (F.col("price") * F.col("quantity")).cast(MONEY_TOTAL_TYPE)


def typed_sales(sales: DataFrame) -> DataFrame:
    """Parse each sale's ``price`` as a monetary value and add its ``amount``."""
    return sales.withColumn("price", read_money(F.col("price"))).withColumn(
        "amount", sale_amount()
    )


def typed_users(users: DataFrame) -> DataFrame:
    """Parse each profile's ``account_balance`` as a monetary value."""
    return users.withColumn("account_balance", read_money(F.col("account_balance")))


def typed_positions(positions: DataFrame) -> DataFrame:
    """Parse ``longitude`` and ``latitude`` as numbers and add an ``is_valid`` flag.

    Updates write the two coordinate fields but leave the ``lon_lat`` pair from the insert unchanged, so each
    coordinate falls back to that pair only if its own value cannot be parsed.
    """
    coordinates = {
        name: F.coalesce(read_number(F.col(name)), read_number(F.get("lon_lat", index)))
        for index, name in enumerate(["longitude", "latitude"])
    }
    parsed = positions.withColumns(coordinates)
    return parsed.withColumn(
        "is_valid", is_valid_coordinate(F.col("longitude"), F.col("latitude"))
    )


def find_range_violations(
    documents: DataFrame, ranges: Mapping[str, tuple[float, float] | None]
) -> DataFrame:
    """Return one row per document and numeric column that fails validation with ``no_value`` or ``out_of_range``."""

    def check_column(column: str, bounds: tuple[float, float] | None) -> Column:
        value = F.col(column)
        violation = F.when(value.isNull() | F.isnan(value), "no_value")
        if bounds is not None:
            violation = violation.when(~value.between(*bounds), "out_of_range")
        return F.struct(F.lit(column).alias("field_name"), violation.alias("problem"))

    checks = F.array(
        *(check_column(column, bounds) for column, bounds in ranges.items())
    )
    return documents.select("doc_id", F.inline(checks)).dropna(subset=["problem"])


def validate_documents(collections: Mapping[str, DataFrame]) -> DataFrame:
    """Return all violations of ``VALID_RANGES`` in the given collections."""
    parsers = {
        USERS.name: typed_users,
        POSITIONS.name: typed_positions,
        SALES.name: typed_sales,
    }
    violations = {
        name: find_range_violations(parsers[name](docs), VALID_RANGES[name])
        for name, docs in collections.items()
    }
    return union_with_tag(violations, "coll_name")
