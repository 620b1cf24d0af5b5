"""Decode, re-key, transform and encode topic records. All operators also support streaming DataFrames.

The transforms operate on rows with a parsed ``document`` and, once it has been set, a ``record_key``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from changefold.functions.documents import (
    Field,
    as_long,
    as_scalar_text,
    as_text,
    get_source_names,
    select_fields,
    extract_fields,
    with_computed_column,
    with_document,
    with_field,
    drop_fields,
)
from changefold.functions.nesting import to_json_text
from changefold.schema import ID_FIELD

_DOCUMENT_PATH = "fullDocument"

# Supported key types and their converters. Integers may be quoted.
KEY_TYPES = {"scalar": as_scalar_text, "text": as_text, "integer": as_long}


def with_record_document(
    records: DataFrame, only: Sequence[str] | None = None
) -> DataFrame:
    """Parse ``record_value`` into a ``document`` column; null unless it is a single UTF-8 encoded JSON object."""
    return with_document(
        records, F.try_validate_utf8(F.col("record_value").cast("string")), only=only
    )


def parse_record_documents(
    records: DataFrame, only: Sequence[str] | None = None
) -> DataFrame:
    """Add the parsed ``document`` and drop records whose value is not a JSON object."""
    return with_record_document(records, only).filter(F.col("document").isNotNull())


def parse_documents_with_id(
    records: DataFrame, fields: Sequence[Field] = ()
) -> DataFrame:
    """Add ``doc_id`` and the typed ``fields``, keeping only JSON objects with a string ``_id``."""
    return decode_json(records, [ID_FIELD, *fields]).filter(F.col("doc_id").isNotNull())


def decode_json(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add one typed column per declared field. Unparseable fields and records produce nulls."""
    parsed = with_record_document(records, only=get_source_names(fields))
    return parsed.select(*records.columns, *extract_fields(F.col("document"), fields))


def collection_topic() -> Column:
    """Return the default topic name for a collection: ``<database>.<collection>``."""
    return F.concat_ws(".", "db_name", "coll_name")


@dataclass(frozen=True)
class TopicNames:
    """Topic naming scheme for changes: ``<prefix>.<database>.<collection>.<suffix>``, omitting unset parts.

    ``namespace_map`` overrides the namespace part. Keys match in order of precedence: ``<database>.<collection>``,
    then ``<database>``, which keeps the collection name after the mapped name, then the wildcard ``*``.
    """

    prefix: str | None = None
    suffix: str | None = None
    namespace_map: Mapping[str, str] | None = None

    def topic(self) -> Column:
        """Build the topic name from the ``db_name`` and ``coll_name`` columns."""
        renames = dict(self.namespace_map or {})
        fallback = F.lit(renames.pop("*")) if "*" in renames else collection_topic()
        by_collection = [
            F.when(collection_topic() == old, new) for old, new in renames.items()
        ]
        by_database = [
            F.when(F.col("db_name") == old, F.concat_ws(".", F.lit(new), "coll_name"))
            for old, new in renames.items()
        ]
        namespace = F.coalesce(*by_collection, *by_database, fallback)
        return F.concat_ws(
            ".", F.lit(self.prefix or None), namespace, F.lit(self.suffix or None)
        )


def document_key_text() -> Column:
    """Return the default record key for a document: ``{"_id":"<doc_id>"}``."""
    return F.to_json(
        F.struct(F.col("doc_id").alias("_id")), {"ignoreNullFields": "false"}
    )


def parse_envelopes(changes: DataFrame) -> DataFrame:
    """Prepare change events for transforms: add their ``topic``, default ``record_key`` and parsed ``document``."""
    routed = changes.withColumns(
        {"topic": collection_topic(), "record_key": document_key_text()}
    )
    return with_document(routed, F.col("full_document"))


def add_fields(rows: DataFrame, fields: Mapping[str, object]) -> DataFrame:
    """Set constants at dotted paths in the document. A leading ``fullDocument.`` refers to the document root."""
    for path, constant in fields.items():
        path_parts = path.removeprefix(f"{_DOCUMENT_PATH}.").split(".")
        value = F.parse_json(F.lit(json.dumps(constant)))
        rows = with_computed_column(
            rows, "document", with_field(F.col("document"), path_parts, value)
        )
    return rows


def unwrap_full_document(rows: DataFrame) -> DataFrame:
    """Strip the envelope from parsed change events, dropping events without a parseable document."""
    return rows.filter(F.col("document").isNotNull()).select(
        "seq", "doc_id", "topic", "record_key", "document"
    )


def value_to_key(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Set ``record_key`` to an object containing the given document fields."""
    return with_computed_column(
        rows, "record_key", select_fields(F.col("document"), fields)
    )


def extract_key_field(
    rows: DataFrame, field: str, key_type: str = "scalar"
) -> DataFrame:
    """Replace a key from ``value_to_key`` with one of its fields as a string; null unless it matches ``key_type``."""
    return rows.withColumn(
        "record_key", KEY_TYPES[key_type](F.col("record_key")[field]).cast("string")
    )


def require_field(rows: DataFrame, field: str, key_type: str = "scalar") -> DataFrame:
    """Keep the rows whose document has a value of ``key_type`` in the top-level ``field``."""
    return rows.filter(KEY_TYPES[key_type](F.col("document")[field]).isNotNull())


def exclude_fields(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Remove top-level fields from the document."""
    return rows.withColumn("document", drop_fields(F.col("document"), fields))


def encode_records(rows: DataFrame) -> DataFrame:
    """Serialize the key and document to the string columns ``record_key`` and ``record_value``."""
    if isinstance(rows.schema["record_key"].dataType, MapType):
        rows = rows.withColumn("record_key", F.to_json("record_key"))
    return rows.withColumn("record_value", to_json_text(F.col("document"))).drop(
        "document"
    )
