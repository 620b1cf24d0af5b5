"""Declarative filters.

A filter is a condition, ``{"field": "price", "comparator": "gte", "value": 250}``, or a boolean combination:
``{"and": [...]}``, ``{"or": [...]}`` or ``{"not": ...}``. A condition on a null value is treated as false, so its
negation is true.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.plans.errors import (
    validate_definition_keys,
    resolve_option,
    validate_name,
)

Filter = Mapping[str, Any]

_COMPARATORS: dict[str, Callable[[Column, Any], Column]] = {
    "eq": operator.eq,
    "ne": operator.ne,
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
    "in": lambda column, values: column.isin(list(values)),
    "exists": lambda column, _: column.isNotNull(),
    "prefix": lambda column, prefix: column.startswith(prefix),
    "matches": lambda column, pattern: column.rlike(pattern),
}


def dynamic_filter(rows: DataFrame, definition: Filter) -> DataFrame:
    """Apply a filter definition as a single predicate, which Spark pushes down to the scan where possible."""
    return rows.filter(build_predicate(definition, rows.columns))


def build_predicate(definition: Filter, columns: Sequence[str]) -> Column:
    """Compile a filter into a predicate that is true for matching rows and false or null otherwise."""
    for op_name, combine, identity in (
        ("and", operator.and_, True),
        ("or", operator.or_, False),
    ):
        if op_name in definition:
            validate_definition_keys(definition, [op_name])
            return reduce(
                combine,
                (build_predicate(child, columns) for child in definition[op_name]),
                F.lit(identity),
            )
    if "not" in definition:
        validate_definition_keys(definition, ["not"])
        return ~F.coalesce(build_predicate(definition["not"], columns), F.lit(False))

    validate_definition_keys(definition, ["field", "comparator"], ["value"])
    compare = resolve_option(definition["comparator"], _COMPARATORS, "comparator")
    if definition["comparator"] != "exists":
        validate_definition_keys(definition, ["field", "comparator", "value"])
    return compare(
        F.col(validate_name(definition["field"], columns, "field")),
        definition.get("value"),
    )
