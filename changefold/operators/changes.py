"""Filter change events by operation type, parse their payloads and format them as audit log entries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions.documents import (
    DOCUMENT_TYPE,
    as_boolean,
    describe_value,
    empty_if_null,
    with_computed_column,
    with_document,
)
from changefold.functions.times import format_iso_timestamp
from changefold.operators.keyed import row_weight, union_with_tag
from changefold.schema import DOCUMENT_KEY

DOCUMENT_OPERATIONS = ("insert", "replace", "update", "delete")
UPDATED_FIELDS = "update_description.updated_fields"
REMOVED_FIELDS = "update_description.removed_fields"

# Operations with a dedicated audit log format; all others are logged as the full event.
_ITEMISED_OPERATIONS = ("insert", "update", "delete")


def is_operation(*operations: str) -> Column:
    """Return whether an event has one of the given operation types (case-sensitive)."""
    return F.col("operation_type").isin(*operations)


def has_full_document() -> Column:
    """Return whether an event contains a full document that replaces any previous version."""
    return is_operation("insert", "replace")


def is_document_event() -> Column:
    """Return whether an event changes a single document rather than a collection or database."""
    return is_operation(*DOCUMENT_OPERATIONS) & F.col("doc_id").isNotNull()


def event_weight() -> Column:
    """Return the ``row_weight`` of an event, including its payloads."""
    return row_weight(
        "full_document", UPDATED_FIELDS, F.array_join(REMOVED_FIELDS, ",")
    )


def with_payload(events: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
    """Add the parsed ``payload``: the full document for inserts and replaces, or the updated fields for updates."""
    raw_json = F.when(has_full_document(), F.col("full_document")).when(
        is_operation("update"), F.col(UPDATED_FIELDS)
    )
    return with_document(events, raw_json, "payload", only)


def determines_field(name: str) -> Column:
    """Return whether an event determines a field's value, as all do except updates that neither set nor remove it.

    Requires the ``payload`` column from ``with_payload``.
    """
    return (
        ~is_operation("update")
        | F.col("payload")[name].isNotNull()
        | _removes_field(name)
    )


def field_value_after(name: str) -> Column:
    """Return a field's value after an event that satisfies ``determines_field``, or SQL null if it is then absent."""
    return F.when(~_removes_field(name), F.col("payload")[name])


def with_patch(events: DataFrame) -> DataFrame:
    """Add a ``patch`` column for updates. A malformed payload sets no fields, and removals override set values."""
    parsed = with_document(
        events, F.when(is_operation("update"), F.col(UPDATED_FIELDS)), "patch"
    )
    updated = empty_if_null(F.col("patch"))
    removed = _removed_field_names()
    assignments = F.map_filter(updated, lambda name, _: ~_removes_field(name))
    removals = F.map_from_arrays(
        removed, F.array_repeat(F.lit(None), F.size(removed))
    ).cast(DOCUMENT_TYPE)
    patch = F.when(
        F.array_size(REMOVED_FIELDS) > 0, F.map_concat(assignments, removals)
    ).otherwise(updated)
    return with_computed_column(parsed, "patch", F.when(is_operation("update"), patch))


def match_operation(changes: DataFrame, operations: Sequence[str]) -> DataFrame:
    """Return the events with one of the given operation types."""
    return changes.filter(is_operation(*operations))


def filter_document_events(changes: DataFrame) -> DataFrame:
    """Return the inserts, replaces, updates and deletes that have a document id."""
    return changes.filter(is_document_event())


def deduplicate_events(changes: DataFrame) -> DataFrame:
    """Drop duplicate events. Rows with the same ``seq`` are redeliveries of one event."""
    # The key columns are redundant for deduplication, but including them enables predicate pushdown to the scan.
    return changes.dropDuplicates(
        ["seq", *(column for column in DOCUMENT_KEY if column in changes.columns)]
    )


def merge_change_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union feeds keyed by collection name into a single feed tagged with ``coll_name``."""
    return union_with_tag(feeds, "coll_name")


def select_inserts(changes: DataFrame) -> DataFrame:
    """Return inserts with their ``document_id`` and ``new_document``."""
    return match_operation(changes, ["insert"]).select(
        *_identity_columns(), F.col("full_document").alias("new_document")
    )


def select_updates(changes: DataFrame) -> DataFrame:
    """Return updates with their ``document_id``, ``updated_fields`` as JSON and comma-separated ``removed_fields``."""
    return match_operation(changes, ["update"]).select(
        *_identity_columns(),
        UPDATED_FIELDS,
        F.array_join(REMOVED_FIELDS, ",").alias("removed_fields"),
    )


def select_deletes(changes: DataFrame) -> DataFrame:
    """Return deletes, which have a ``document_id`` but no payload."""
    return match_operation(changes, ["delete"]).select(*_identity_columns())


def select_other_events(changes: DataFrame) -> DataFrame:
    """Return all other events (including replaces) in full, adding the upper-cased operation type as ``label``."""
    return changes.filter(~is_operation(*_ITEMISED_OPERATIONS)).withColumn(
        "label", F.upper("operation_type")
    )


def change_log_entries(changes: DataFrame) -> DataFrame:
    """Format each row as an audit log entry with a header line and the raw payload for its operation type."""
    is_itemised = is_operation(*_ITEMISED_OPERATIONS)
    header = F.format_string(
        "[%s] %s %s %s:",
        format_iso_timestamp(F.col("event_time")),
        F.upper("operation_type"),
        F.when(is_itemised, "in").otherwise("operation in"),
        F.coalesce("coll_name", "db_name"),
    )
    event_json = F.to_json(
        F.struct(*changes.columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    return changes.select(
        "seq",
        "coll_name",
        header.alias("header"),
        F.col("doc_id").alias("document_id"),
        F.when(is_operation("insert"), F.col("full_document")).alias("new_document"),
        F.when(is_operation("update"), F.col(UPDATED_FIELDS)).alias("updated_fields"),
        F.when(is_operation("update"), F.array_join(REMOVED_FIELDS, ",")).alias(
            "removed_fields"
        ),
        F.when(~is_itemised, event_json).alias("whole_event"),
    )


def explode_updated_fields(changes: DataFrame) -> DataFrame:
    """Explode each distinct update into one row per set or removed field, with the new value of set fields."""

    def make_entry(change_kind: str, name: Column, value: Column) -> Column:
        return F.struct(
            F.lit(change_kind).alias("change_kind"),
            name.alias("field_name"),
            value.alias("value"),
        )

    entries = F.array(
        F.transform(
            F.map_entries("payload"),
            lambda field: make_entry("set", field["key"], field["value"]),
        ),
        F.transform(
            _removed_field_names(),
            lambda name: make_entry("removed", name, F.lit(None).cast("variant")),
        ),
    )
    updates = with_payload(deduplicate_events(match_operation(changes, ["update"])))
    fields = updates.select(
        "seq", *DOCUMENT_KEY, F.inline(F.flatten(F.array_compact(entries)))
    )
    return fields.select(
        "seq",
        "change_kind",
        "field_name",
        *DOCUMENT_KEY,
        *describe_value(F.col("value")),
    )


def with_activity_kind(events: DataFrame) -> DataFrame:
    """Add ``kind``: ``insert``, ``delete``, ``soft_delete`` (an update setting isDeleted), ``update`` or ``other``."""
    update_json = F.when(is_operation("update"), F.col(UPDATED_FIELDS))
    kind = (
        F.when(is_operation("insert", "delete"), F.col("operation_type"))
        .when(~is_operation("update"), "other")
        .when(as_boolean(F.col("_update")["isDeleted"]), "soft_delete")
        .otherwise("update")
    )
    return (
        with_document(events, update_json, "_update", only=["isDeleted"])
        .withColumn("kind", kind)
        .drop("_update")
    )


def _removed_field_names() -> Column:
    return F.array_distinct(F.array_compact(REMOVED_FIELDS))


def _removes_field(name: str | Column) -> Column:
    return is_operation("update") & F.array_contains(REMOVED_FIELDS, name).eqNullSafe(
        True
    )


def _identity_columns() -> list[Column]:
    return [
        F.col("seq"),
        F.col("db_name"),
        F.col("coll_name"),
        F.col("doc_id").alias("document_id"),
    ]
