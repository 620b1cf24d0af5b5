"""Reconstruct document state from a change log.

In ``seq`` order, an insert or replace sets a document, an update patches it if it exists, and a delete removes
it. The result depends only on the latest insert, replace or delete (the *base*) and the latest subsequent write
to each field. Both are max aggregations, so no sorting or deduplication is needed: tasks partially aggregate
their events before the shuffle, and late, duplicate or out-of-order events are handled correctly.

A *digest* is this compacted state for one document, and can be merged incrementally with further events:

``base_seq``       the base's ``seq``; null if only updates have been seen
``base_document``  the base's JSON text; null if the base is a delete or there is none
``patches``        the latest write to each field after the base: name, seq and value (null for a removal)
``last_seq``       the maximum ``seq`` seen
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.functions.documents import (
    apply_patch,
    as_boolean,
    describe_value,
    evaluate_once,
    join_sorted_names,
    select_fields,
    empty_if_null,
    parse_document,
    json_equals,
    with_computed_column,
    with_document,
)
from changefold.functions.nesting import to_json_text
from changefold.functions.times import utc_date
from changefold.operators.changes import (
    determines_field,
    filter_document_events,
    event_weight,
    field_value_after,
    is_document_event,
    is_operation,
    has_full_document,
    with_patch,
    with_payload,
)
from changefold.operators.keyed import (
    KeyStats,
    compute_key_stats,
    row_weight,
    repartition_for_grouping,
    union_by_name,
    weighted_count,
)
from changefold.schema import DOCUMENT_KEY, DOCUMENT_SORT_KEY

_STATES = ["old", "new"]


def compute_change_stats(changes: DataFrame, max_events: int | None = None) -> KeyStats:
    """Compute event size statistics by document. A key with over ``max_events`` events is hot regardless of size."""
    return compute_key_stats(
        filter_document_events(changes), DOCUMENT_SORT_KEY, event_weight(), max_events
    )


def fold_changes(
    changes: DataFrame,
    fields: Sequence[str] | None = None,
    earlier: DataFrame | None = None,
    key_stats: KeyStats | None = None,
) -> DataFrame:
    """Merge changes and any ``earlier`` digests into one digest per document, patching only ``fields`` if given.

    Pass ``key_stats`` from ``compute_change_stats`` on the same changes to avoid an extra scan.
    """
    key_stats = key_stats or compute_change_stats(changes)
    if earlier is not None:
        # Repartition the existing digests together with the changes to merge them without an extra shuffle.
        digest_events = _digests_to_events(earlier)
        changes = union_by_name(changes, digest_events)
        key_stats = key_stats._replace(
            weight=key_stats.weight
            + weighted_count(digest_events, row_weight("full_document")),
            hot_rows=union_by_name(
                key_stats.hot_rows, digest_events.filter(key_stats.is_hot)
            ),
        )
    digests = []
    for events in _partition_events(changes, key_stats):
        if fields is not None:
            events = events.withColumn("patch", select_fields(F.col("patch"), fields))
        if earlier is not None:
            events = events.withColumn("patch", F.coalesce("stored_patch", "patch"))
        digests.append(compact_events(events, DOCUMENT_SORT_KEY))
    return union_by_name(*digests)


def compact_events(
    events: DataFrame, keys: Sequence[str], counting: bool = False
) -> DataFrame:
    """Build one digest per key from rows with ``seq``, ``operation_type``, ``full_document`` and an update's ``patch``.

    The input is scanned once. With ``counting``, each digest also has ``n_events``, its distinct event count.
    """
    seq, base_seq = F.col("seq"), F.col("base_seq")
    writes = _explode_field_writes(events, keys)
    base_aggs = [
        F.max(base_seq).alias("base_seq"),
        F.max_by("base_document", base_seq).alias("base_document"),
    ]
    latest_aggs = [
        *base_aggs,
        F.max(seq).alias("seq"),
        F.max_by("value", seq).alias("value"),
    ]
    count_aggs = []
    if counting:
        # Group each event's first row by its seq, so duplicates collapse and the event is counted once.
        event_seq = F.when(F.zeroifnull("place") == 0, seq).alias("event")
        writes = writes.groupBy(*keys, "name", event_seq).agg(*latest_aggs)
        writes = writes.withColumn(
            "n_events", F.col("event").isNotNull().cast("bigint")
        )
        count_aggs = [F.sum("n_events").alias("n_events")]
    patches = F.collect_list(
        F.when(F.col("name").isNotNull(), F.struct("name", "seq", "value"))
    ).alias("patches")
    latest_writes = writes.groupBy(*keys, "name").agg(*latest_aggs, *count_aggs)
    digests = latest_writes.groupBy(*keys).agg(
        *base_aggs, patches, F.max(seq).alias("last_seq"), *count_aggs
    )
    return digests.withColumn(
        "patches",
        F.filter("patches", lambda p: base_seq.isNull() | (p["seq"] > base_seq)),
    )


def with_patched_document(df: DataFrame, base_json: Column, patch: Column) -> DataFrame:
    """Add ``document`` by patching ``base_json``. A null base yields null; an unparseable one is treated as empty."""
    parsed = with_computed_column(with_document(df, base_json), "_patch", patch)
    base = empty_if_null(F.col("document"))
    patch = F.col("_patch")
    patched = F.when(F.size(patch) > 0, apply_patch(base, patch)).otherwise(base)
    return with_computed_column(
        parsed, "document", F.when(base_json.isNotNull(), patched)
    ).drop("_patch")


def with_digest_document(digests: DataFrame) -> DataFrame:
    """Add the ``document`` reconstructed from each digest; null if the document does not exist."""
    return with_patched_document(
        digests, F.col("base_document"), _patches_to_map(F.col("patches"), "value")
    )


def get_current_documents(digests: DataFrame) -> DataFrame:
    """Return the digests of existing documents, each with its reconstructed ``document``."""
    return with_digest_document(digests.dropna(subset=["base_document"]))


def materialize_state(changes: DataFrame) -> DataFrame:
    """Return each current ``document`` as JSON text, with its ``base_seq`` and the ``patch_seqs`` of patched fields."""
    return get_current_documents(fold_changes(changes)).select(
        *DOCUMENT_KEY,
        to_json_text(F.col("document")).alias("document"),
        "base_seq",
        _patches_to_map(F.col("patches"), "seq").alias("patch_seqs"),
    )


def explode_state_fields(state: DataFrame) -> DataFrame:
    """Explode materialized state into one row per document field, with its value and the ``seq`` that last set it."""
    fields = with_document(state, F.col("document")).select(
        *DOCUMENT_KEY,
        "base_seq",
        "patch_seqs",
        F.explode("document").alias("field_name", "value"),
    )
    set_seq = F.coalesce(F.col("patch_seqs")[F.col("field_name")], F.col("base_seq"))
    return fields.select(
        *DOCUMENT_KEY,
        "field_name",
        set_seq.alias("set_seq"),
        *describe_value(F.col("value")),
    )


def get_state_as_of(
    changes: DataFrame, as_of: datetime, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return a snapshot of the documents at ``as_of`` (inclusive), projected to ``fields`` if given."""
    documents = get_current_documents(
        fold_changes(changes.filter(F.col("event_time") <= F.lit(as_of)), fields)
    )
    document = (
        F.col("document")
        if fields is None
        else select_fields(F.col("document"), fields)
    )
    return documents.select(*DOCUMENT_KEY, "last_seq", document.alias("document"))


def compute_net_changes(digests: DataFrame) -> DataFrame:
    """Convert each digest to a single change equivalent to all of its events: ``net_operation`` and ``patch``.

    The patch is the full document for a ``replace``, and empty for a ``delete``.
    """
    has_no_base = F.col("base_seq").isNull()
    operation = (
        F.when(has_no_base, "update")
        .when(F.col("base_document").isNull(), "delete")
        .otherwise("replace")
    )
    patch = F.when(has_no_base, _patches_to_map(F.col("patches"), "value")).otherwise(
        empty_if_null(F.col("document"))
    )
    changes = with_digest_document(digests).withColumns(
        {"net_operation": operation, "patch": patch}
    )
    return changes.drop("base_seq", "base_document", "patches", "document")


def compact_changes(changes: DataFrame) -> DataFrame:
    """Compact the log to one net change per document, with its distinct event count as ``n_events``."""
    digests = [
        compact_events(events, DOCUMENT_SORT_KEY, counting=True)
        for events in _partition_events(changes)
    ]
    return compute_net_changes(union_by_name(*digests))


def compute_state_diff(
    changes: DataFrame, earlier: datetime, later: datetime
) -> DataFrame:
    """Find documents ``added``, ``removed`` or ``changed`` between the states just before ``earlier`` and ``later``."""
    event_dfs = _partition_events(changes.filter(F.col("event_time") < F.lit(later)))
    digest_pairs = union_by_name(
        *(_build_digest_pairs(events, earlier) for events in event_dfs)
    )
    # Only parse documents that exist in both states and whose base or patch seqs differ.
    old, new = map(F.col, _STATES)
    has_same_seqs = (old["base_seq"] == new["base_seq"]) & (
        old["patches"]["seq"] == new["patches"]["seq"]
    )
    field_matches = F.map_zip_with(
        _digest_to_document(old),
        _digest_to_document(new),
        lambda _, a, b: json_equals(a, b),
    )
    changed_fields = F.when(
        old.isNotNull() & new.isNotNull(),
        F.map_keys(F.map_filter(field_matches, lambda _, is_equal: ~is_equal)),
    )
    compared = with_computed_column(
        digest_pairs.filter(~has_same_seqs.eqNullSafe(True)),
        "differing",
        changed_fields,
    )
    status = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(F.size("differing") > 0, "changed")
    )
    return compared.select(
        *DOCUMENT_KEY,
        status.alias("status"),
        join_sorted_names(F.col("differing")).alias("changed_fields"),
    ).dropna(subset=["status"])


def count_documents_over_time(changes: DataFrame) -> DataFrame:
    """Count each collection's stored, live and soft-deleted documents at the end of each day on which it had events.

    Events are pre-aggregated per document and day, so the windows run over days rather than individual events.
    """
    is_document_change = is_document_event()
    existence = F.when(
        is_document_change & ~is_operation("update"),
        F.struct("seq", has_full_document().alias("value")),
    )
    soft_delete_value = as_boolean(field_value_after("isDeleted")).alias("value")
    soft_delete_flag = F.when(
        is_document_change & determines_field("isDeleted"),
        F.struct("seq", soft_delete_value),
    )
    document_days = (
        with_payload(changes, only=["isDeleted"])
        .groupBy(*DOCUMENT_SORT_KEY, utc_date(F.col("event_time")).alias("event_date"))
        .agg(F.max(existence).alias("existence"), F.max(soft_delete_flag).alias("flag"))
    )

    document_window = Window.partitionBy(*DOCUMENT_SORT_KEY).orderBy("event_date")
    exists, is_deleted = (
        F.max(column).over(document_window)["value"] for column in ("existence", "flag")
    )
    metrics = {
        "n_documents": exists,
        "n_live": exists & ~is_deleted,
        "n_soft_deleted": exists & is_deleted,
    }
    states = document_days.withColumns(
        {name: F.when(condition, 1).otherwise(0) for name, condition in metrics.items()}
    )
    deltas = states.withColumns(
        {
            name: F.col(name) - F.lag(name, 1, 0).over(document_window)
            for name in metrics
        }
    )

    daily_deltas = deltas.groupBy("db_name", "coll_name", "event_date").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    collection_window = Window.partitionBy("db_name", "coll_name").orderBy("event_date")
    return daily_deltas.withColumns(
        {name: F.sum(name).over(collection_window) for name in metrics}
    )


def _partition_events(
    changes: DataFrame, key_stats: KeyStats | None = None
) -> list[DataFrame]:
    """Repartition document events to bound task size and add their ``patch``. Hot keys are returned separately."""
    event_dfs = repartition_for_grouping(
        filter_document_events(changes),
        DOCUMENT_SORT_KEY,
        ["seq"],
        event_weight(),
        key_stats,
    )
    return [with_patch(events) for events in event_dfs]


def _digests_to_events(digests: DataFrame) -> DataFrame:
    """Expand digests into equivalent events: the base, one update per patched field, and a no-op at ``last_seq``.

    The field writes are already parsed and are returned in ``stored_patch``.
    """
    base_document = F.col("base_document")
    update_op = F.lit("update")
    null = F.lit(None)

    def build_event(*values: Column) -> Column:
        names = ("seq", "operation_type", "full_document", "stored_patch")
        return F.struct(*(value.alias(name) for value, name in zip(values, names)))

    base_event = build_event(
        F.col("base_seq"),
        F.when(base_document.isNull(), "delete").otherwise("insert"),
        base_document,
        null,
    )
    noop_event = build_event(F.col("last_seq"), update_op, null, null)
    patch_events = F.transform(
        "patches",
        lambda p: build_event(
            p["seq"], update_op, null, F.create_map(p["name"], p["value"])
        ),
    )
    return digests.select(
        *DOCUMENT_SORT_KEY,
        F.inline(F.concat(F.array(base_event, noop_event), patch_events)),
    )


def _explode_field_writes(
    events: DataFrame, passthrough_cols: Sequence[str | Column]
) -> DataFrame:
    """Explode updates into one row per written field. Any other event yields one row with a null ``name``."""
    return events.select(
        *passthrough_cols,
        "seq",
        F.when(~is_operation("update"), F.col("seq")).alias("base_seq"),
        F.when(has_full_document(), F.coalesce("full_document", F.lit("{}"))).alias(
            "base_document"
        ),
        F.posexplode_outer(F.when(is_operation("update"), F.col("patch"))).alias(
            "place", "name", "value"
        ),
    )


def _build_digest_pairs(events: DataFrame, earlier: datetime) -> DataFrame:
    """Build each document's ``old`` (before ``earlier``) and ``new`` (all events) digest; null where it does not exist.

    Both are aggregated together, so an event is sorted once even if it contributes to both, and no join is needed.
    """
    entries = _explode_field_writes(
        events,
        [*DOCUMENT_SORT_KEY, (F.col("event_time") < F.lit(earlier)).alias("is_early")],
    )
    entry = F.struct("seq", "base_seq", "base_document", "value")
    seq = F.col("seq")
    # Drop no-op updates: they also have a null name and could be mistaken for the latest base.
    writes = entries.dropna(how="all", subset=["name", "base_seq"])
    latest_writes = writes.groupBy(*DOCUMENT_SORT_KEY, "name").agg(
        F.max_by(entry, F.when(F.col("is_early"), seq)).alias("old"),
        F.max_by(entry, seq).alias("new"),
    )
    digest_pairs = latest_writes.groupBy(*DOCUMENT_SORT_KEY).agg(
        *(_aggregate_digest(F.col(name)).alias(name) for name in _STATES)
    )
    return digest_pairs.dropna(how="all", subset=_STATES)


def _aggregate_digest(latest_write: Column) -> Column:
    """Aggregate a document's ``latest_write`` per ``name`` into a digest; null if the document does not exist."""
    base_seq = F.max(latest_write["base_seq"])
    base_document = F.max_by(latest_write["base_document"], latest_write["base_seq"])
    write = F.struct(
        "name", latest_write["seq"].alias("seq"), latest_write["value"].alias("value")
    )
    writes = F.collect_list(
        F.when(F.col("name").isNotNull() & latest_write.isNotNull(), write)
    )
    patches = F.filter(writes, lambda patch: patch["seq"] > base_seq)
    digest = F.struct(
        base_seq.alias("base_seq"),
        base_document.alias("base_document"),
        patches.alias("patches"),
    )
    return F.when(base_document.isNotNull(), digest)


def _patches_to_map(patches: Column, value_field: str) -> Column:
    return F.map_from_arrays(patches["name"], patches[value_field])


def _digest_to_document(digest: Column) -> Column:
    base = empty_if_null(parse_document(digest["base_document"]))
    return evaluate_once(
        _patches_to_map(digest["patches"], "value"),
        lambda patch: apply_patch(base, patch),
    )
