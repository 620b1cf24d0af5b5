"""Declarative transformation rules, applied in order, each to the output of the previous rule.

``{"cast": "price", "to": "money"}``             to money or any Spark type; unparseable values become null
``{"rename": "price", "to": "cost"}``
``{"derive": "band", "as": "'low'", "where": <filter>}``  a Spark SQL expression; ``where`` is optional
``{"drop": ["note"]}`` and ``{"keep": ["doc_id", "cost"]}``

Rules can evaluate arbitrary Spark SQL expressions, so accept them only from users authorized to run queries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.functions.numbers import read_money
from changefold.plans.errors import (
    DefinitionError,
    validate_definition_keys,
    validate_name,
)
from changefold.plans.filters import build_predicate

Rule = Mapping[str, Any]


def transform_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply rules in order. An invalid rule raises ``DefinitionError`` with its number and the reason."""
    for rule_number, rule in enumerate(rules, start=1):
        try:
            rule_type = validate_name(
                next((key for key in rule if key in _RULE_HANDLERS), dict(rule)),
                _RULE_HANDLERS,
                "rule",
            )
            rows = _RULE_HANDLERS[rule_type](rows, rule)
        except (DefinitionError, AnalysisException) as error:
            raise DefinitionError(
                f"rule {rule_number}: {str(error).strip().splitlines()[0]}"
            ) from error
    return rows


def _cast(rows: DataFrame, rule: Rule) -> DataFrame:
    validate_definition_keys(rule, ["cast", "to"])
    name = validate_name(rule["cast"], rows.columns, "column")
    value = F.col(name)
    return rows.withColumn(
        name,
        (
            read_money(value.cast("string"))
            if rule["to"] == "money"
            else value.try_cast(rule["to"])
        ),
    )


def _rename(rows: DataFrame, rule: Rule) -> DataFrame:
    validate_definition_keys(rule, ["rename", "to"])
    if rule["to"] in rows.columns:
        raise DefinitionError(f"there already is a column {rule['to']!r}")
    return rows.withColumnRenamed(
        validate_name(rule["rename"], rows.columns, "column"), rule["to"]
    )


def _derive(rows: DataFrame, rule: Rule) -> DataFrame:
    """Add or replace a column using a Spark SQL expression.

    Rows that do not match ``where`` keep their existing value, or get null if the column is new.
    """
    validate_definition_keys(rule, ["derive", "as"], ["where"])
    name, value = rule["derive"], F.expr(rule["as"])
    if "where" in rule:
        fallback = F.col(name) if name in rows.columns else None
        value = F.when(build_predicate(rule["where"], rows.columns), value).otherwise(
            fallback
        )
    return rows.withColumn(name, value)


def _drop(rows: DataFrame, rule: Rule) -> DataFrame:
    validate_definition_keys(rule, ["drop"])
    return rows.drop(
        *(validate_name(name, rows.columns, "column") for name in rule["drop"])
    )


def _keep(rows: DataFrame, rule: Rule) -> DataFrame:
    validate_definition_keys(rule, ["keep"])
    return rows.select(
        *(validate_name(name, rows.columns, "column") for name in rule["keep"])
    )


_RULE_HANDLERS = {
    "cast": _cast,
    "rename": _rename,
    "derive": _derive,
    "drop": _drop,
    "keep": _keep,
}
