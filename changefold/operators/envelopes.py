"""Parse raw change data capture (CDC) envelopes from topic records into change events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions.documents import (
    DOCUMENT_TYPE,
    as_identifier,
    as_instant,
    as_long,
    as_text,
    as_text_list,
    is_long,
    with_computed_column,
)
from changefold.functions.nesting import to_json_text
from changefold.operators.changes import DOCUMENT_OPERATIONS, is_operation
from changefold.operators.exports import unwrap_extended_json
from changefold.operators.keyed import lookup_join, union_by_name
from changefold.operators.records import with_record_document
from changefold.schema import ARRIVAL_ORDER, DOCUMENT_KEY

ACCEPTED = "accepted"
EVENT_COLUMNS = (
    "seq",
    "db_name",
    "coll_name",
    "operation_type",
    "doc_id",
    "full_document",
    "update_description",
    "event_time",
    "received_at",
)

_MAX_SECONDS, _ORDINALS = 2**31, 2**32


def validate_envelopes(records: DataFrame, seq_field: str | None = None) -> DataFrame:
    """Return every record with its parsed ``EVENT_COLUMNS`` and a validation ``outcome``.

    The outcome is the first failed check: ``not_object``, ``not_event`` (missing operation or database),
    ``no_position`` or ``no_key`` (document operation without an id). Valid records are ``accepted``.

    The event time and ``seq`` come from ``clusterTime``; without it, ``seq`` falls back to ``seq_field``.
    Extended JSON wrappers such as ``{"$oid": ...}`` are unwrapped in keys, documents and patches.
    """

    def get_field(name: str, *path: str) -> Column:
        return F.try_variant_get(
            F.col("document")[name],
            "$" + "".join(f'["{key}"]' for key in path),
            "variant",
        )

    def get_cluster_time_part(part: str, limit: int) -> Column:
        value = get_field("clusterTime", "$timestamp", part)
        number = F.when(is_long(value), value.try_cast("bigint"))
        return F.when(number.between(0, limit - 1), number)

    long_id = as_text(get_field("documentKey", "_id", "$numberLong"))
    id_candidates = [
        as_identifier(get_field("documentKey", "_id")),
        as_text(get_field("documentKey", "_id", "$oid")),
    ]
    headers = with_record_document(records).withColumns(
        {
            "seq": get_cluster_time_part("t", _MAX_SECONDS) * _ORDINALS
            + get_cluster_time_part("i", _ORDINALS),
            "db_name": as_text(get_field("ns", "db")),
            "coll_name": as_text(get_field("ns", "coll")),
            "operation_type": as_text(get_field("operationType")),
            "doc_id": F.coalesce(
                *id_candidates, F.when(long_id.rlike(r"^-?\d+\z"), long_id)
            ),
        }
    )
    is_update = is_operation("update")
    payload = F.when(
        is_update, get_field("updateDescription", "updatedFields")
    ).otherwise(get_field("fullDocument"))
    removed_fields = as_text_list(
        get_field("updateDescription", "removedFields")
    ).alias("removed_fields")
    cluster_time = F.timestamp_seconds(F.shiftright("seq", _ORDINALS.bit_length() - 1))
    events = with_computed_column(
        headers,
        "payload",
        unwrap_extended_json(to_json_text(payload.try_cast(DOCUMENT_TYPE))),
    ).select(
        *records.columns,
        F.coalesce(
            "seq", as_long(get_field(seq_field)) if seq_field else F.lit(None)
        ).alias("seq"),
        *DOCUMENT_KEY,
        "operation_type",
        F.when(~is_update, F.col("payload")).alias("full_document"),
        F.when(
            is_update,
            F.struct(F.col("payload").alias("updated_fields"), removed_fields),
        ).alias("update_description"),
        F.coalesce(
            cluster_time, as_instant(get_field("wallTime")), "record_time"
        ).alias("event_time"),
        F.col("record_time").alias("received_at"),
        F.when(F.col("document").isNull(), "not_object").alias("outcome"),
    )
    rejection_reason = (
        F.when(
            F.col("operation_type").isNull() | F.col("db_name").isNull(), "not_event"
        )
        .when(F.col("seq").isNull(), "no_position")
        .when(is_operation(*DOCUMENT_OPERATIONS) & F.col("doc_id").isNull(), "no_key")
    )
    return events.withColumn(
        "outcome", F.coalesce("outcome", rejection_reason, F.lit(ACCEPTED))
    )


def decode_change_events(records: DataFrame) -> DataFrame:
    """Return the events accepted by ``validate_envelopes``. Use ``EnvelopeIngestJob`` to keep rejected records too."""
    return (
        validate_envelopes(records, seq_field="seq")
        .filter(F.col("outcome") == ACCEPTED)
        .select(*EVENT_COLUMNS)
    )


def mark_duplicates(
    validated: DataFrame, ingested: DataFrame | None = None
) -> DataFrame:
    """Mark an accepted record as ``repeat`` if its ``seq`` arrived earlier or is already in ``ingested``."""
    is_accepted = F.col("outcome") == ACCEPTED
    arrival_order = F.struct(*ARRIVAL_ORDER)
    # Previously ingested rows have null arrival columns, so they sort before any new record.
    occurrences = union_by_name(
        validated.filter(is_accepted).select("seq", *ARRIVAL_ORDER), ingested
    )
    seq_stats = occurrences.groupBy("seq").agg(
        F.min(arrival_order).alias("first"), F.count("*").alias("n_claims")
    )
    joined = lookup_join(validated, seq_stats.filter("n_claims > 1"), ["seq"])
    outcome = F.when(
        is_accepted & (arrival_order > F.col("first")), "repeat"
    ).otherwise(F.col("outcome"))
    return joined.withColumn("outcome", outcome).select(*validated.columns)
