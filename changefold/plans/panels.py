"""Dashboard panels: views over a collection's current documents that support incremental updates.

A panel is ``{"collection": ..., "view": ...}``. The view's input is the collection's typed fields. With
``"saved_filters": true``, the input has one row per document and matching saved filter, with the ``filter_id``.
Measures must be numeric.

A panel's aggregates have one row per ``group_key`` and ``measure``, holding the ``total``, the ``divisor`` for
averages, and the group's ``n_rows``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from changefold.operators.collections import normalize_documents
from changefold.operators.keyed import union_by_name
from changefold.plans.errors import (
    DefinitionError,
    validate_definition_keys,
    resolve_option,
)
from changefold.plans.saved_filters import match_saved_filters
from changefold.plans.views import View, evaluate_view
from changefold.schema import COLLECTIONS

Panel = Mapping[str, Any]

# Store totals as decimals so that retracting a document leaves no floating-point error.
_TOTAL_TYPE = "decimal(38,12)"
AGGREGATE_SCHEMA = f"group_key string, measure string, total {_TOTAL_TYPE}, divisor bigint, n_rows bigint"

_ADDITIVE_COLUMNS = ("total", "divisor", "n_rows")


def is_additive(panel: Panel) -> bool:
    """Return whether a panel's aggregates can be updated incrementally from the changed documents alone."""
    view = panel["view"]
    return "limit" not in view and all(
        measure["function"] in ("count", "sum", "avg") for measure in view["measures"]
    )


def build_panel_rows(
    panel: Panel,
    documents: DataFrame,
    saved_filters: DataFrame | None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the input to a panel's view from rows with ``coll_name``, ``doc_id`` and the JSON string ``document``.

    The result does not depend on the view, so panels that differ only in their view can share it.
    """
    validate_definition_keys(panel, ["collection", "view"], ["saved_filters"])
    collection = resolve_option(
        panel["collection"], {coll.name: coll for coll in COLLECTIONS}, "collection"
    )
    documents = documents.filter(F.col("coll_name") == collection.name)
    passthrough_cols = [*keep, "doc_id"]
    if panel.get("saved_filters"):
        if saved_filters is None:
            raise DefinitionError(
                "the panel uses saved filters, but there is no table of them"
            )
        documents = match_saved_filters(documents, "document", saved_filters)
        passthrough_cols = [*passthrough_cols, "filter_id"]
    return normalize_documents(
        documents, F.col("document"), collection.fields, passthrough_cols
    )


def compute_panel_aggregates(
    panel: Panel, documents: DataFrame, saved_filters: DataFrame | None
) -> DataFrame:
    """Compute a panel's aggregates from documents, preparing them with ``build_panel_rows``."""
    return compute_view_aggregates(
        build_panel_rows(panel, documents, saved_filters), panel["view"]
    )


def compute_view_aggregates(df: DataFrame, view: View) -> DataFrame:
    """Evaluate a panel's view on the output of ``build_panel_rows``."""
    # Analyze the unmodified view first so that errors refer to the user's own definition.
    view_schema = evaluate_view(df, view).schema
    for name in (measure["name"] for measure in view["measures"]):
        if not isinstance(data_type := view_schema[name].dataType, NumericType):
            raise DefinitionError(
                f"a panel shows numbers, but the measure {name!r} is a {data_type.simpleString()}"
            )

    helper_measures = [{"name": "_n_rows", "function": "count"}]
    measure_structs = []
    for measure in view["measures"]:
        name, total_col, divisor = measure["name"], measure["name"], F.lit(None)
        if measure["function"] == "avg":
            total_col = f"_sum_{name}"
            divisor = F.col(f"_count_{name}")
            helper_measures += [
                {**measure, "name": f"_{function}_{name}", "function": function}
                for function in ("sum", "count")
            ]
        measure_structs.append(
            F.struct(
                F.lit(name),
                _cast_to_total_type(F.col(total_col)),
                divisor.cast("bigint"),
            )
        )

    measures = [*view["measures"], *helper_measures]
    aggregated_df = evaluate_view(df, {**view, "measures": measures}).drop("row_no")
    group_key = F.to_json(
        F.struct(*aggregated_df.columns[: -len(measures)]),
        {"ignoreNullFields": "false", "timeZone": "UTC"},
    )
    return aggregated_df.select(
        group_key, F.inline(F.array(*measure_structs)), "_n_rows"
    ).toDF("group_key", "measure", *_ADDITIVE_COLUMNS)


def update_aggregates(
    aggregates: DataFrame, retractions: DataFrame, additions: DataFrame
) -> DataFrame:
    """Update aggregates by subtracting those of the old document versions and adding those of the new versions."""
    negated_df = retractions.withColumns(
        {name: -F.col(name) for name in _ADDITIVE_COLUMNS}
    )
    grouped = union_by_name(aggregates, negated_df, additions).groupBy(
        "group_key", "measure"
    )
    updated_df = grouped.agg(*(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS))
    return updated_df.filter((F.col("n_rows") > 0) | (F.col("group_key") == "{}"))


def aggregate_value() -> Column:
    """Return an aggregate's final value: ``total / divisor`` for averages, otherwise ``total``."""
    total = F.col("total").cast("double")
    return F.when(F.col("divisor").isNull(), total).otherwise(
        F.try_divide(total, F.col("divisor"))
    )


def _cast_to_total_type(value: Column) -> Column:
    """Cast a measure to ``_TOTAL_TYPE``. Out-of-range values fail the panel instead of silently becoming null."""
    return F.when(
        value.isNotNull(),
        F.coalesce(
            value.try_cast(_TOTAL_TYPE), F.raise_error("a measure is out of range")
        ),
    )
