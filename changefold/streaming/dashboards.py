"""Dashboard panels that users can redefine while the stream is running."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import (
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    SparkRuntimeException,
)
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from changefold.folders import materialize
from changefold.operators.changes import has_full_document
from changefold.operators.keyed import get_latest_by_key, union_by_name, union_with_tag
from changefold.plans.errors import DefinitionError
from changefold.plans.panel_edits import TOTALS_KEY, compute_totals_by_edit
from changefold.plans.panels import (
    AGGREGATE_SCHEMA,
    Panel,
    update_aggregates,
    is_additive,
    build_panel_rows,
    compute_panel_aggregates,
    aggregate_value,
    compute_view_aggregates,
)
from changefold.schema import COLLECTION_NAMES, DATABASE
from changefold.session import empty_dataframe
from changefold.sinks.tables import BatchTable, KeyedTable
from changefold.sources.streams import (
    StreamSource,
    document_event_stream,
    source_change_stream,
)
from changefold.sources.tables import SCHEMAS, scan_collection
from changefold.streaming.dedup import stream_dedup
from changefold.streaming.job import StreamingJob, stream_fanout
from changefold.streaming.state import StateChanges, StateTable, existing_documents

_EDIT_SCHEMA = "panel string, edit_no bigint, definition string"
_STORED_AGGREGATE_SCHEMA = f"panel string, edit_no bigint, filters_hash bigint, error string, {AGGREGATE_SCHEMA}"

# Errors that a user's panel definition can cause. Other errors, such as storage failures, must fail the batch.
_DEFINITION_ERRORS = (
    DefinitionError,
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    SparkRuntimeException,
)

logger = logging.getLogger(__name__)


@dataclass(kw_only=True)
class LiveDashboardJob(StreamingJob):
    """Keep dashboard panels up to date with both the change feed and their definitions.

    Panel edits and new files in the saved filters table are additional stream inputs. They take effect in the
    next batch, without a restart or a new change event, and apply retroactively to all documents.

    A panel is fully recomputed when its definition changes. After that, counts, sums and means are updated
    incrementally from the changed documents, which are parsed once for all panels on the same collection. If a
    panel fails on the data, it has no values, reports an error in ``status`` and is retried in the next batch.
    Other panels are unaffected.
    """

    filters_path: str | None = None
    database: str = DATABASE

    def __post_init__(self) -> None:
        self.edits = BatchTable(
            self.spark, self.path("edits"), blank_schema=_EDIT_SCHEMA
        )
        self.state = StateTable(self.spark, self.path("state"))
        self.tallies = BatchTable(
            self.spark, self.path("tallies"), blank_schema=_STORED_AGGREGATE_SCHEMA
        )

    def save(self, *panels: Panel) -> None:
        """Add or update panels, rejecting invalid definitions up front. May be called from another process."""
        empty_documents = empty_dataframe(
            self.spark, "coll_name string, doc_id string, document string"
        )
        empty_filters = self.filters_path and empty_dataframe(
            self.spark, SCHEMAS["filter_rules"]
        )
        for panel in panels:
            compute_panel_aggregates(panel, empty_documents, empty_filters)
        self._record({panel["view"]["name"]: json.dumps(panel) for panel in panels})

    def remove(self, name: str) -> None:
        """Remove a panel from the dashboard."""
        self._record({name: None})

    def stages(self) -> dict[str, DataStreamWriter]:
        changes = document_event_stream(
            self.spark, self.source, self.database, COLLECTION_NAMES
        )
        edits = self.edits.read_stream(StructType.fromDDL(_EDIT_SCHEMA))
        inputs = [changes, edits.select("edit_no")]
        if self.filters_path is not None:
            filters_source = StreamSource.of_path(
                self.filters_path, "filter_rules", ignoreMissingFiles="true"
            )
            inputs.append(filters_source.read(self.spark).select("filter_id"))
        return {"refresh": stream_fanout(union_by_name(*inputs), [self._refresh])}

    def result(self) -> DataFrame:
        """Return one row per panel, group and measure, with the edit number of the panel's definition."""
        aggregates = self.tallies.read().filter(F.col("measure").isNotNull())
        return aggregates.select(
            "panel", "edit_no", "group_key", "measure", aggregate_value().alias("value")
        )

    def status(self) -> DataFrame:
        """Return one row per panel with its active edit and, if it failed in the last batch, the ``error``."""
        return (
            self.tallies.read()
            .filter(F.col("measure").isNull())
            .select("panel", "edit_no", "error")
        )

    def _record(self, definitions: Mapping[str, str | None]) -> None:
        edit_no = self.edits.next_batch_id()
        edits = F.array(
            *(
                F.struct(F.lit(name), F.lit(edit_no), F.lit(definition))
                for name, definition in definitions.items()
            )
        )
        single_row_df = self.spark.range(0, 1, numPartitions=1)
        self.edits.append(
            single_row_df.select(F.inline(edits.cast(f"array<struct<{_EDIT_SCHEMA}>>")))
        )

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.filter(F.col("seq").isNotNull())
        state_changes = (
            None
            if batch_id > 0 and changes.isEmpty()
            else self.state.merge(changes, batch_id)
        )
        active_edits = get_latest_by_key(
            self.edits.read(), ["panel"], ["edit_no"]
        ).dropna(subset=["definition"])
        refresh = _DashboardRefresh(
            self, state_changes, self.tallies.read_before(batch_id)
        )
        panel_results = map(refresh.stored_rows, active_edits.collect())
        self.tallies.replace(
            union_by_name(
                empty_dataframe(self.spark, _STORED_AGGREGATE_SCHEMA), *panel_results
            ),
            batch_id,
        )


class _DashboardRefresh:
    """Refresh a dashboard for one micro-batch. Results shared between panels are computed lazily and cached."""

    def __init__(
        self,
        job: LiveDashboardJob,
        revision: StateChanges | None,
        previous_results: DataFrame | None,
    ) -> None:
        self._job = job
        self._revision = revision
        self._shown = previous_results
        self._changed: dict[tuple[str, bool], DataFrame] = {}

    def stored_rows(self, edit: Row) -> DataFrame:
        """Return a panel's status row and, if evaluation succeeds, its aggregates."""
        id_columns = {"panel": F.lit(edit.panel), "edit_no": F.lit(edit.edit_no)}
        status = (
            self._job.spark.range(0, 1, numPartitions=1)
            .withColumns(id_columns)
            .drop("id")
        )
        panel = json.loads(edit.definition)
        try:
            filters, filters_hash = (
                self._saved_filters if panel.get("saved_filters") else (None, 0)
            )
            if (edit.panel, edit.edit_no, filters_hash) in self._up_to_date:
                aggregates = self._followed(edit.panel, panel, filters)
            else:
                aggregates = self._evaluated(panel, filters)
        except _DEFINITION_ERRORS as error:
            logger.exception("panel %r failed as of edit %d", edit.panel, edit.edit_no)
            return status.withColumn("error", F.lit(str(error).partition("\n")[0]))
        return union_by_name(aggregates, status).withColumns(
            {**id_columns, "filters_hash": F.lit(filters_hash)}
        )

    def _evaluated(self, panel: Panel, filters: DataFrame | None) -> DataFrame:
        return materialize(
            compute_panel_aggregates(panel, self._job.state.documents(), filters)
        )

    def _followed(
        self, name: str, panel: Panel, filters: DataFrame | None
    ) -> DataFrame:
        """Return updated aggregates for a panel that was up to date before this batch."""
        previous_aggregates = self._shown.filter(
            (F.col("panel") == name) & F.col("measure").isNotNull()
        )
        if self._revision is None:
            return previous_aggregates
        if not is_additive(panel):
            return self._evaluated(panel, filters)
        rows = self._changed_rows(panel, filters)
        before, after = (
            compute_view_aggregates(rows.filter(F.col("_side") == side), panel["view"])
            for side in StateChanges._fields
        )
        return materialize(update_aggregates(previous_aggregates, before, after))

    def _changed_rows(self, panel: Panel, filters: DataFrame | None) -> DataFrame:
        """Apply ``build_panel_rows`` to the before and after images of the batch's documents, tagged by ``_side``."""
        cache_key = (panel["collection"], filters is not None)
        if cache_key not in self._changed:
            documents_by_side = {
                side: existing_documents(state)
                for side, state in self._revision._asdict().items()
            }
            self._changed[cache_key] = materialize(
                build_panel_rows(
                    panel,
                    union_with_tag(documents_by_side, "_side"),
                    filters,
                    ["_side"],
                )
            )
        return self._changed[cache_key]

    @cached_property
    def _up_to_date(self) -> set[tuple[str, int, int]]:
        """The name, edit number and saved filters checksum of each panel that succeeded in the previous batch."""
        if self._shown is None:
            return set()
        succeeded = self._shown.filter(
            F.col("measure").isNull() & F.col("error").isNull()
        )
        return set(
            map(tuple, succeeded.select("panel", "edit_no", "filters_hash").collect())
        )

    @cached_property
    def _saved_filters(self) -> tuple[DataFrame | None, int]:
        """A snapshot of the saved filters table and a checksum for detecting changes to it."""
        if self._job.filters_path is None:
            return None, 0
        filters = materialize(
            scan_collection(
                self._job.spark, self._job.filters_path, SCHEMAS["filter_rules"]
            )
        )
        return filters, filters.agg(F.bit_xor(F.xxhash64("*"))).first()[0] or 0


@dataclass(kw_only=True)
class TimedPanelsJob(StreamingJob):
    """Aggregate inserted and replaced documents using the panel definitions active at their arrival time.

    The edits table is reloaded for every batch, so each edit applies from its effective time without a restart.
    """

    edits_path: str
    database: str = DATABASE

    def __post_init__(self) -> None:
        self.totals = KeyedTable(self.spark, self.path("totals"), TOTALS_KEY)

    def stages(self) -> dict[str, DataStreamWriter]:
        documents = source_change_stream(self.spark, self.source, self.database).filter(
            has_full_document()
        )
        deduplicated = stream_dedup(
            documents.select("seq", "coll_name", "full_document", "received_at"),
            ["seq"],
        )
        return {"total": stream_fanout(deduplicated, [self._add])}

    def result(self) -> DataFrame:
        return self.totals.read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        edits = scan_collection(self.spark, self.edits_path, SCHEMAS["dashboard_edits"])
        batch_totals = materialize(compute_totals_by_edit(batch_df, edits))
        grouped = union_by_name(
            batch_totals,
            self.totals.lookup(batch_totals.select(*TOTALS_KEY), before=batch_id),
        ).groupBy(*TOTALS_KEY)
        self.totals.upsert(
            grouped.agg(
                *(F.sum(name).alias(name) for name in ("n_documents", "total"))
            ),
            batch_id,
        )
