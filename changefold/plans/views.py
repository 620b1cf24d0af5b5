"""Declarative dashboard views, defined by the following keys.

``name``         name of the temporary view to register
``measures``     ``[{"name": "revenue", "function": "sum", "field": "amount"}, ...]``; ``count`` needs no field
``rules``        optional transformation rules, applied first
``filter``       an optional filter, applied to the result of the rules
``time_bucket``  optional: ``{"name": "week_start", "field": "sale_date", "unit": "week"}``, in UTC
``dimensions``   optional columns to group by, after the time bucket
``order``        optional sort columns, each ascending with nulls first, or descending if prefixed with ``-``
``limit``        optional row limit; returned rows are numbered from 1 in ``row_no``
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions.times import bucket_start, utc_date
from changefold.operators.keyed import get_top_n_rows
from changefold.plans.errors import (
    DefinitionError,
    validate_definition_keys,
    resolve_option,
    validate_name,
)
from changefold.plans.filters import dynamic_filter
from changefold.plans.rules import transform_rules

View = Mapping[str, Any]

_TIME_UNITS: dict[str, Callable[[Column], Column]] = {
    "minute": lambda time: bucket_start(time, timedelta(minutes=1)),
    "hour": lambda time: bucket_start(time, timedelta(hours=1)),
    "day": utc_date,
    "week": lambda time: F.trunc(utc_date(time), "week"),
    "month": lambda time: F.trunc(utc_date(time), "month"),
}

_AGGREGATE_FUNCTIONS: dict[str, Callable[[Column], Column]] = {
    "count": F.count,
    "count_distinct": F.count_distinct,
    "sum": lambda value: F.coalesce(F.sum(value), F.lit(0)),
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
}


def custom_view(rows: DataFrame, view: View) -> DataFrame:
    """Evaluate a view definition and register the result as a temporary view for SQL queries."""
    result_df = evaluate_view(rows, view)
    result_df.createOrReplaceTempView(view["name"])
    return result_df


def evaluate_view(rows: DataFrame, view: View) -> DataFrame:
    """Evaluate a view definition. Grouping columns break sort ties so that the ordering is deterministic."""
    validate_definition_keys(
        view,
        ["name", "measures"],
        ["rules", "filter", "time_bucket", "dimensions", "order", "limit"],
    )
    if not view["measures"]:
        raise DefinitionError("a view needs at least one measure")
    rows = transform_rules(rows, view.get("rules", []))
    if "filter" in view:
        rows = dynamic_filter(rows, view["filter"])

    group_cols = (
        [_time_bucket(view["time_bucket"], rows.columns)]
        if "time_bucket" in view
        else []
    )
    group_cols += [
        F.col(validate_name(name, rows.columns, "dimension"))
        for name in view.get("dimensions", [])
    ]
    aggregated_df = rows.groupBy(*group_cols).agg(
        *(_measure(measure, rows.columns) for measure in view["measures"])
    )

    sort_keys = [
        _sort_key(sort_spec, aggregated_df.columns)
        for sort_spec in [*view.get("order", []), *aggregated_df.columns]
    ]
    if "limit" in view:
        return get_top_n_rows(aggregated_df, sort_keys, view["limit"], "row_no")
    return aggregated_df.orderBy(*sort_keys) if "order" in view else aggregated_df


def _time_bucket(bucket: Mapping[str, str], columns: Sequence[str]) -> Column:
    validate_definition_keys(bucket, ["name", "field", "unit"])
    truncate = resolve_option(bucket["unit"], _TIME_UNITS, "time unit")
    return truncate(F.col(validate_name(bucket["field"], columns, "field"))).alias(
        bucket["name"]
    )


def _measure(measure: Mapping[str, str], columns: Sequence[str]) -> Column:
    validate_definition_keys(measure, ["name", "function"], ["field"])
    aggregate = resolve_option(measure["function"], _AGGREGATE_FUNCTIONS, "function")
    is_row_count = measure["function"] == "count" and "field" not in measure
    value = (
        F.lit(1)
        if is_row_count
        else F.col(validate_name(measure.get("field"), columns, "field"))
    )
    return aggregate(value).alias(measure["name"])


def _sort_key(sort_spec: str, columns: Sequence[str]) -> Column:
    column = F.col(validate_name(sort_spec.removeprefix("-"), columns, "order column"))
    return column.desc() if sort_spec.startswith("-") else column.asc()
