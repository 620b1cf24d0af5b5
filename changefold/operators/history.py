"""Reconstruct document version history from a change feed whose updates contain only the changed fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefold.folders import materialize
from changefold.functions.documents import (
    Field,
    get_source_names,
    empty_if_null,
    with_document,
)
from changefold.functions.versions import assemble_versions
from changefold.operators.changes import (
    determines_field,
    deduplicate_events,
    filter_document_events,
    event_weight,
    field_value_after,
    is_operation,
    has_full_document,
    with_patch,
    with_payload,
)
from changefold.operators.keyed import (
    KeyStats,
    get_max_chunk_rows,
    row_weight,
    repartition_by_key,
    union_by_name,
    weighted_count,
)
from changefold.operators.state import (
    compact_events,
    compute_change_stats,
    compute_net_changes,
)
from changefold.operators.timeline import (
    SLICE,
    WindowFrame,
    RunningAggregate,
    Timeline,
    get_min_slice_rows,
)
from changefold.schema import DOCUMENT_KEY, DOCUMENT_SORT_KEY, USER_TEXT_FIELD

_STEP_COLUMNS = ("seq", "operation_type", "cause", "full_document", "patch")


def document_timeline(
    changes: DataFrame, max_slice_rows: int | None = None, n_rows: int | None = None
) -> Timeline:
    """Build a timeline of each document's events, ordered by ``seq``."""
    return Timeline.of(
        filter_document_events(changes),
        DOCUMENT_SORT_KEY,
        ["seq"],
        max_slice_rows,
        n_rows,
    )


def parse_events(
    changes: DataFrame, field_names: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate document events and add their parsed ``payload``."""
    return with_payload(
        deduplicate_events(filter_document_events(changes)), field_names
    )


def measure_histories(changes: DataFrame) -> KeyStats:
    """Compute key statistics once, for use in both compaction and replay.

    Events for hot keys are materialized separately, so steps that need only those avoid a full scan.
    """
    stats = compute_change_stats(changes, max_events=get_min_slice_rows(changes))
    return (
        stats._replace(hot_rows=materialize(stats.hot_rows))
        if stats.hot_weight
        else stats
    )


def document_versions(
    changes: DataFrame, snapshot: DataFrame | None = None, sizes: KeyStats | None = None
) -> DataFrame:
    """Return the full ``document`` after each distinct insert, replace and applied update, or null after a delete.

    Each row includes its event's ``seq`` and ``operation_type``. Replay resumes from ``snapshot``, which holds at most
    one earlier version per document, with a ``seq`` lower than any of its ``changes`` and the ``document`` as JSON
    text. ``sizes`` is the result of ``measure_histories`` for the same changes.
    """
    sizes = sizes or measure_histories(changes)
    timeline = document_timeline(
        sizes.hot_rows, max_slice_rows=get_max_chunk_rows(changes), n_rows=sizes.n_rows
    )
    seed_events = None if snapshot is None else _versions_to_events(snapshot)
    n_rows = sizes.weight + (
        0
        if seed_events is None
        else weighted_count(seed_events, row_weight("full_document"))
    )
    events = _deduplicate_steps(filter_document_events(changes), seed_events, n_rows)

    partition_keys = list(DOCUMENT_SORT_KEY)
    if timeline.has_hot_keys:
        partition_keys.append(SLICE)
        sliced = timeline.sliced(
            _deduplicate_steps(sizes.hot_rows, seed_events, n_rows).filter(
                timeline.is_hot
            )
        )
        hot_events = materialize(
            sliced.select(
                *partition_keys, *_STEP_COLUMNS, event_weight().alias("weight")
            )
        )
        hot_weight = weighted_count(hot_events, F.col("weight"))
        events = union_by_name(
            events.filter(~timeline.is_hot),
            hot_events,
            _build_slice_start_events(
                repartition_by_key(hot_events, partition_keys, hot_weight)
            ),
        )
    versions = _replay_events(
        repartition_by_key(events, partition_keys, n_rows), partition_keys, "cause"
    ).dropna(subset=["cause"])
    return versions.select(
        *DOCUMENT_KEY, "seq", F.col("cause").alias("operation_type"), "document"
    )


def version_history(changes: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return an SCD Type 2 row per insert, replace and applied update: version, validity interval and field values."""
    timeline = document_timeline(changes)
    events = parse_events(changes, get_source_names(fields)).withColumns(
        {f.column: field_value_after(f.name) for f in fields}
    )
    # Wrap each write in a struct so that writes which leave a field null are forward-filled too.
    writes = [
        F.when(
            determines_field(name), F.struct(parse(F.col(column)).alias("value"))
        ).alias(column)
        for column, name, parse in fields
    ]
    events = events.select(
        *DOCUMENT_KEY,
        "seq",
        F.col("event_time").alias("valid_from"),
        "operation_type",
        *writes,
    )
    replayed = timeline.scan(
        events,
        exists=RunningAggregate(
            "nearest", F.when(~is_operation("update"), has_full_document())
        ),
        valid_to=RunningAggregate("nearest", F.col("valid_from"), WindowFrame.AFTER),
        **{
            field.column: RunningAggregate("nearest", F.col(field.column))
            for field in fields
        },
    )
    versions = replayed.filter(F.col("exists"))
    if timeline.has_hot_keys:
        # A scan reads hot-key rows twice, so materialize to avoid recomputing the previous scan.
        versions = materialize(versions)
    numbered = timeline.scan(versions, version=RunningAggregate("sum", F.lit(1)))
    values = [F.col(field.column)["value"].alias(field.column) for field in fields]
    return numbered.select(
        *DOCUMENT_KEY, "version", "seq", "valid_from", "valid_to", *values
    )


def field_readings_with_owner(changes: DataFrame, field: Field) -> DataFrame:
    """Return each valid value written to a field, with the ``user_id`` from the document's last insert or replace."""
    payload = F.col("payload")
    owner = F.when(has_full_document(), F.struct(USER_TEXT_FIELD.of(payload))).alias(
        "owner"
    )
    events = parse_events(changes, get_source_names([USER_TEXT_FIELD, field])).select(
        *DOCUMENT_KEY, "seq", "event_time", field.of(payload), owner
    )
    events_with_owner = document_timeline(changes).scan(
        events, owner=RunningAggregate("nearest", F.col("owner"))
    )
    return events_with_owner.dropna(subset=[field.column]).select(
        "owner.user_id", "seq", "event_time", field.column
    )


def _deduplicate_steps(
    events: DataFrame, seed_events: DataFrame | None, n_rows: int
) -> DataFrame:
    """Deduplicate events, append ``seed_events`` and add a ``patch`` to updates.

    ``cause`` holds each event's operation type and is null for seed events.
    """
    partitioned = repartition_by_key(events, ["seq", *DOCUMENT_KEY], n_rows)
    return with_patch(
        union_by_name(
            deduplicate_events(partitioned).withColumn(
                "cause", F.col("operation_type")
            ),
            seed_events,
        )
    )


def _versions_to_events(versions: DataFrame) -> DataFrame:
    """Convert versions, with ``document`` as JSON text, to equivalent replace and delete events."""
    operation = F.when(F.col("document").isNull(), "delete").otherwise("replace")
    return versions.withColumn("operation_type", operation).withColumnRenamed(
        "document", "full_document"
    )


def _build_slice_start_events(events: DataFrame) -> DataFrame:
    """Build seed events that initialize each slice of a hot document with its state after the preceding slices."""
    net_changes = compute_net_changes(
        compact_events(events, [*DOCUMENT_KEY, SLICE])
    ).select(
        *DOCUMENT_KEY,
        F.col("last_seq").alias("seq"),
        F.col("net_operation").alias("operation_type"),
        F.to_json("patch").alias("full_document"),
        "patch",
        F.lead(SLICE)
        .over(Window.partitionBy(*DOCUMENT_KEY).orderBy(SLICE))
        .alias(SLICE),
    )
    start_versions = _replay_events(
        net_changes.dropna(subset=[SLICE]), DOCUMENT_KEY, SLICE
    )
    return _versions_to_events(
        start_versions.withColumn("document", F.to_json("document"))
    )


def _replay_events(
    events: DataFrame, partition_keys: Sequence[str], label_column: str
) -> DataFrame:
    """Return the ``document`` after each applied event, with the event's ``seq`` and ``label_column``.

    Both windows are partitioned by at least ``partition_keys``, so they share one shuffle. Only each event's own
    payload is sorted: base documents are parsed once, and full versions are assembled last from the sorted rows
    in a streaming pass.
    """
    is_update = is_operation("update")
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    base_columns = {"base_seq": F.col("seq"), "exists": has_full_document()}
    events_with_base = events.withColumns(
        {
            name: F.last(F.when(~is_update, value), ignorenulls=True).over(
                running_window
            )
            for name, value in base_columns.items()
        }
    )
    applied = events_with_base.filter(~is_update | F.col("exists"))

    base_keys = [*partition_keys, "base_seq"]
    base_window = (
        Window.partitionBy(*base_keys)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    patch_key_sets = F.collect_set(F.when(is_update, F.map_keys("patch"))).over(
        base_window
    )
    annotated = applied.withColumn(
        "patched_names", F.when(~is_update, F.array_distinct(F.flatten(patch_key_sets)))
    )
    parsed = with_document(
        annotated.sortWithinPartitions(*base_keys, "seq"),
        F.when(has_full_document(), F.col("full_document")),
    )

    payload = F.when(is_update, F.col("patch")).otherwise(
        empty_if_null(F.col("document"))
    )
    writes = parsed.select(
        *DOCUMENT_KEY,
        "seq",
        label_column,
        "exists",
        payload.alias("document"),
        "patched_names",
    )
    versions = writes.mapInArrow(assemble_versions, writes.drop("patched_names").schema)
    return versions.withColumn(
        "document", F.when(F.col("exists"), F.col("document"))
    ).drop("exists")
