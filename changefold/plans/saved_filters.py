"""Match documents against saved dashboard filters by joining to a table with one row per condition.

A filter matches if all of its conditions are true. Every condition requires the document to belong to its
collection and have a non-null top-level ``field_name``; ``exists`` checks nothing else. ``eq``, ``ne`` and ``prefix``
compare the value's original text with the ``operand``; ``gt`` and ``lt`` compare both as numbers. Comparisons
involving objects, arrays, null operands or unknown comparators evaluate to false.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions.documents import (
    evaluate_once,
    has_value,
    quote_numbers,
    value_type,
    with_computed_column,
    with_document,
)
from changefold.functions.numbers import read_number
from changefold.operators.keyed import broadcast_if_small

_TEXT_COMPARATORS = ["eq", "ne", "prefix"]
_CONDITIONS_PER_PACK = 1000


def match_saved_filters(df: DataFrame, text: str, conditions: DataFrame) -> DataFrame:
    """Return each row once per matching ``filter_id``. ``df`` needs ``coll_name`` and the JSON column named by ``text``.

    Each document is joined to its collection's filters in batches of hundreds, usually a single batch. This avoids
    an aggregation after the join, and each field is parsed once per batch however many conditions reference it.
    """
    joined_df = with_document(df, F.col(text), "_parsed").join(
        broadcast_if_small(_batch_filters(conditions)), "coll_name"
    )
    # Parsing loses a number's original formatting, so reparse with numbers quoted when one is compared as text.
    needs_reparse = F.exists(
        "text_fields", lambda name: value_type(F.col("_parsed")[name]) == "number"
    )
    reparsed_df = with_document(
        joined_df, F.when(needs_reparse, quote_numbers(F.col(text))), "_spelt"
    )
    field_values = F.transform(
        "fields", lambda name: _parse_field_value(F.coalesce("_spelt", "_parsed")[name])
    )
    values_df = with_computed_column(
        reparsed_df, "_readings", F.map_from_arrays("fields", field_values)
    )

    def matches_filter(saved_filter: Column) -> Column:
        return F.forall(
            saved_filter["conditions"],
            lambda c: _evaluate_condition(c, F.col("_readings")[c["field_name"]]),
        )

    return values_df.select(
        F.explode(F.filter("filters", matches_filter)["filter_id"]).alias("filter_id"),
        *df.columns,
    )


def _batch_filters(conditions: DataFrame) -> DataFrame:
    """Batch ``filters`` by collection, listing the ``fields`` each batch references and those it compares as text."""
    num_batches = conditions.count() // _CONDITIONS_PER_PACK + 1
    condition = F.struct(
        "field_name",
        "comparator",
        "operand",
        read_number(F.col("operand")).alias("bound"),
    )
    filters_df = conditions.groupBy("filter_id").agg(
        F.when(F.min("coll_name") == F.max("coll_name"), F.min("coll_name")).alias(
            "coll_name"
        ),
        F.collect_set(condition).alias("conditions"),
        F.collect_set(
            F.when(F.col("comparator").isin(_TEXT_COMPARATORS), F.col("field_name"))
        ).alias("text_fields"),
    )
    satisfiable_df = filters_df.dropna(subset=["coll_name"])
    return satisfiable_df.groupBy(
        "coll_name", F.pmod(F.hash("filter_id"), F.lit(num_batches)).alias("pack")
    ).agg(
        F.collect_list(F.struct("filter_id", "conditions")).alias("filters"),
        F.array_distinct(F.flatten(F.collect_list("conditions.field_name"))).alias(
            "fields"
        ),
        F.array_distinct(F.flatten(F.collect_list("text_fields"))).alias("text_fields"),
    )


def _parse_field_value(value: Column) -> Column:
    """Parse a field into a struct of ``text`` and ``number``, or null if the field is missing or null."""
    text = F.when(~value_type(value).isin("object", "array"), value.try_cast("string"))
    parsed_value = evaluate_once(
        text, lambda raw: F.struct(raw.alias("text"), read_number(raw).alias("number"))
    )
    return F.when(has_value(value), parsed_value)


def _evaluate_condition(condition: Column, reading: Column) -> Column:
    comparator = condition["comparator"]
    operand = condition["operand"]
    bound = condition["bound"]
    is_match = (
        F.when(comparator == "gt", reading["number"] > bound)
        .when(comparator == "lt", reading["number"] < bound)
        .when(comparator == "eq", reading["text"] == operand)
        .when(comparator == "ne", reading["text"] != operand)
        .when(comparator == "prefix", reading["text"].startswith(operand))
        .when(comparator == "exists", reading.isNotNull())
    )
    return F.coalesce(is_match, F.lit(False))
