"""Jobs that maintain current document state and derived aggregates from the change feed.

Events may be late, duplicated or out of order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changefold.folders import materialize
from changefold.functions.documents import (
    Field,
    get_source_names,
    select_fields,
    extract_fields,
    with_computed_column,
)
from changefold.functions.nesting import to_json_text
from changefold.functions.numbers import sum_money
from changefold.functions.times import bucket_start
from changefold.operators.collections import filter_live, sale_amount
from changefold.operators.keyed import KeyStats, get_latest_by_key, union_by_name
from changefold.operators.state import (
    fold_changes,
    compute_change_stats,
    with_digest_document,
)
from changefold.schema import (
    COLLECTION_NAMES,
    DATABASE,
    DOCUMENT_KEY,
    DOCUMENT_SORT_KEY,
    POSITIONS,
    SALES,
    USERS,
)
from changefold.sinks.tables import KeyedTable
from changefold.sources.streams import document_event_stream
from changefold.streaming.job import StreamingJob, stream_fanout

# Tie-break ranks for a user's rows with the same seq: the batch's result > a retraction > the stored row.
_STORED, _WITHDRAWN, _CURRENT = range(3)
_LATEST_VALUE_FIELDS = {
    "profile": (USERS.name, "score"),
    "position": (POSITIONS.name, "country"),
}


class StateChanges(NamedTuple):
    """Before and after images of the documents affected by a batch. ``before`` is ``None`` for the first batch."""

    before: DataFrame | None
    after: DataFrame


class StateTable:
    """A table with one digest per document. Deletes are kept as tombstones so late events cannot undo them.

    If ``fields`` is given, documents are projected to those fields, and each is also stored as a typed column.
    """

    def __init__(
        self, spark: SparkSession, path: str, fields: Sequence[Field] | None = None
    ) -> None:
        self.digests = KeyedTable(spark, path, DOCUMENT_SORT_KEY)
        self.fields = fields

    def start_from(self, documents: DataFrame, seq: int) -> None:
        """Bootstrap a table without ``fields``: write each JSON ``document`` to batch 0 as an insert at ``seq``."""
        empty_patches = (
            F.array()
            .cast("array<struct<name: string, seq: bigint, value: variant>>")
            .alias("patches")
        )
        base_seq, last_seq = (
            F.lit(seq).cast("bigint").alias(name) for name in ("base_seq", "last_seq")
        )
        base_document = F.col("document").alias("base_document")
        digests = documents.select(
            *DOCUMENT_SORT_KEY, base_seq, base_document, empty_patches, last_seq
        )
        self.digests.upsert(digests, 0, expected_rows=documents.count())

    def merge(
        self, changes: DataFrame, batch_id: int, stats: KeyStats | None = None
    ) -> StateChanges:
        """Merge a batch into the digests of the affected documents without reprocessing earlier batches."""
        stats = stats or compute_change_stats(changes)
        before = self.digests.lookup(changes.select(*DOCUMENT_KEY), before=batch_id)
        self.digests.upsert(
            self.folded(changes, before, stats), batch_id, expected_rows=stats.n_keys
        )
        return StateChanges(before, self.digests.read_batch(batch_id))

    def folded(
        self,
        changes: DataFrame,
        previous_state: DataFrame | None,
        stats: KeyStats | None = None,
    ) -> DataFrame:
        """Apply ``changes`` to ``previous_state`` and return the resulting rows without updating the table."""
        field_names = None if self.fields is None else get_source_names(self.fields)
        digests = with_digest_document(
            fold_changes(changes, field_names, previous_state, stats)
        )
        if field_names is not None:
            digests = with_computed_column(
                digests, "document", select_fields(F.col("document"), field_names)
            )
        # Patches are idempotent, so the patched document can become the new base.
        rebased = digests.withColumn("base_document", to_json_text(F.col("document")))
        return rebased.select(
            "*", *extract_fields(F.col("document"), self.fields or ())
        ).drop("document")

    def documents(self) -> DataFrame:
        """Return all documents that currently exist. See ``existing_documents``."""
        return existing_documents(self.digests.read(only=["last_seq", "base_document"]))


def existing_documents(stored_digests: DataFrame) -> DataFrame:
    """Return each existing document with its ``last_seq`` and its ``document`` as JSON text."""
    existing = stored_digests.dropna(subset=["base_document"])
    return existing.select(
        *DOCUMENT_KEY, "last_seq", F.col("base_document").alias("document")
    )


@dataclass(kw_only=True)
class StateJob(StreamingJob):
    """Maintain a table with the current content of every document. Reads all collections by default."""

    database: str | None = None
    collections: Sequence[str] = ()

    def __post_init__(self) -> None:
        self.state = StateTable(self.spark, self.path("state"))

    def stages(self) -> dict[str, DataStreamWriter]:
        changes = document_event_stream(
            self.spark, self.source, self.database, self.collections
        )
        return {"merge": stream_fanout(changes, [self.state.merge])}

    def result(self) -> DataFrame:
        return self.state.documents()


@dataclass(kw_only=True)
class StoreRevenueJob(StreamingJob):
    """Maintain live sales count, units and revenue per store, retracting a changed sale's previous contribution.

    If ``period`` is set, totals are grouped by store and the ``period_start`` of the sale date.
    """

    database: str = DATABASE
    period: timedelta | None = None

    def __post_init__(self) -> None:
        self._groups = {"store_location": F.col("store_location")}
        fields = SALES.pick("store_location", "price", "quantity", "is_deleted")
        if self.period is not None:
            self._groups["period_start"] = bucket_start(F.col("sale_date"), self.period)
            fields += SALES.pick("sale_date")
        self.sales = StateTable(self.spark, self.path("sales"), fields)
        self.totals = KeyedTable(
            self.spark,
            self.path("totals"),
            list(self._groups),
            lookup_by=["store_location"],
        )

    def stages(self) -> dict[str, DataStreamWriter]:
        changes = document_event_stream(
            self.spark, self.source, self.database, [SALES.name]
        )
        return {"total": stream_fanout(changes, [self._update])}

    def result(self) -> DataFrame:
        return self.totals.read()

    def _update(self, changes: DataFrame, batch_id: int) -> None:
        sign = F.col("sign")
        deltas = _signed_live_rows(self.sales.merge(changes, batch_id)).select(
            *(column.alias(name) for name, column in self._groups.items()),
            sign.alias("n_sales"),
            (sign * F.col("quantity")).alias("units"),
            (sign * sale_amount()).alias("revenue"),
        )
        previous_totals = self.totals.lookup(
            deltas.select(*self._groups), before=batch_id
        )
        grouped = union_by_name(deltas, previous_totals).groupBy(*self._groups)
        totals = grouped.agg(
            F.sum("n_sales").alias("n_sales"),
            F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
            sum_money(F.col("revenue")).alias("revenue"),
        )
        self.totals.upsert(totals, batch_id, remove_if=F.col("n_sales") == 0)


@dataclass(kw_only=True)
class UserSummaryJob(StreamingJob):
    """Maintain one row per user with a live profile: the latest score, the latest country, and sales totals.

    ``standings`` stores these aggregates for all users, with or without a profile. Sales totals are updated
    incrementally, and a newer document replaces the latest one. A user's other documents are reread only when the
    latest one is deleted or reassigned. ``holdings`` indexes live profiles and positions by user for that lookup.
    """

    database: str = DATABASE

    def __post_init__(self) -> None:
        fields = [
            *USERS.pick("user_id", "score", "is_deleted"),
            *POSITIONS.pick("country"),
        ]
        self.state = StateTable(
            self.spark, self.path("state"), [*fields, *SALES.pick("price", "quantity")]
        )
        user_document_key = ["user_id", *DOCUMENT_KEY]
        self.holdings = KeyedTable(
            self.spark, self.path("holdings"), user_document_key, lookup_by=["user_id"]
        )
        self.standings = KeyedTable(self.spark, self.path("standings"), ["user_id"])
        self.summary = KeyedTable(self.spark, self.path("summary"), ["user_id"])

    def stages(self) -> dict[str, DataStreamWriter]:
        changes = document_event_stream(
            self.spark, self.source, self.database, COLLECTION_NAMES
        )
        return {"summarise": stream_fanout(changes, [self._update])}

    def result(self) -> DataFrame:
        return self.summary.read().drop("last_seq")

    def _update(self, changes: DataFrame, batch_id: int) -> None:
        deltas = _compute_user_deltas(self.state.merge(changes, batch_id))
        index_deltas = deltas.filter(F.col("coll_name") != SALES.name).drop(
            "n_sales", "revenue"
        )
        self.holdings.upsert(
            get_latest_by_key(index_deltas, self.holdings.keys, ["sign"]),
            batch_id,
            remove_if=F.col("sign") < 0,
        )
        previous_summaries = self.standings.lookup(
            deltas.select("user_id"), before=batch_id
        )
        summaries = _aggregate_user_summaries(union_by_name(deltas, previous_summaries))
        if previous_summaries is not None:
            summaries = self._refilled(materialize(summaries), batch_id)
        rank_resets = {
            name: F.col(name).withField("rank", F.lit(_STORED))
            for name in _LATEST_VALUE_FIELDS
        }
        self.standings.upsert(summaries.withColumns(rank_resets), batch_id)

        updates = self.standings.read_batch(batch_id).select(
            "user_id",
            "profile.score",
            "position.country",
            "n_sales",
            "revenue",
            "profile.last_seq",
        )
        self.summary.upsert(updates, batch_id, remove_if=F.col("last_seq").isNull())

    def _refilled(self, summaries: DataFrame, batch_id: int) -> DataFrame:
        """Recompute the latest profile and position for users whose latest one was retracted."""
        is_retracted = {
            name: F.col(name)["rank"].eqNullSafe(_WITHDRAWN)
            for name in _LATEST_VALUE_FIELDS
        }
        affected_users = summaries.filter(
            is_retracted["profile"] | is_retracted["position"]
        ).select("user_id")
        if affected_users.isEmpty():
            return summaries
        cleared = summaries.withColumns(
            {name: F.when(~cond, F.col(name)) for name, cond in is_retracted.items()}
        )
        return _aggregate_user_summaries(
            union_by_name(
                cleared, self.holdings.lookup(affected_users, before=batch_id + 1)
            )
        )


def _compute_user_deltas(state_changes: StateChanges) -> DataFrame:
    """Return the signed contribution of each live before or after image to its user's summary."""
    sign = F.col("sign")
    collection = F.col("coll_name")
    rank = F.when(sign > 0, _CURRENT).otherwise(_WITHDRAWN).alias("rank")
    latest_value_columns = [
        F.when(collection == coll_name, F.struct("last_seq", rank, value_column)).alias(
            name
        )
        for name, (coll_name, value_column) in _LATEST_VALUE_FIELDS.items()
    ]
    sales_delta = F.when(collection == SALES.name, sign).otherwise(0)
    user_documents = _signed_live_rows(state_changes).dropna(subset=["user_id"])
    delta_columns = [
        sales_delta.alias("n_sales"),
        (sales_delta * sale_amount()).alias("revenue"),
    ]
    return user_documents.select(
        "user_id", *DOCUMENT_KEY, sign, *latest_value_columns, *delta_columns
    )


def _aggregate_user_summaries(df: DataFrame) -> DataFrame:
    return df.groupBy("user_id").agg(
        *(F.max(name).alias(name) for name in _LATEST_VALUE_FIELDS),
        F.sum("n_sales").alias("n_sales"),
        sum_money(F.col("revenue")).alias("revenue"),
    )


def _signed_live_rows(state_changes: StateChanges) -> DataFrame:
    """Return the live rows, with ``sign`` set to -1 for before images and +1 for after images."""
    retractions = (
        None
        if state_changes.before is None
        else state_changes.before.withColumn("sign", F.lit(-1))
    )
    return filter_live(
        union_by_name(state_changes.after.withColumn("sign", F.lit(1)), retractions)
    )
