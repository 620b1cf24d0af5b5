"""Dashboard panels with versioned definitions stored in a table. Each edit is effective until the panel's next edit.

Definitions are evaluated as data, so any number of panels share one pass over the documents. An edit has:

``coll_name``      the source collection; null closes the panel
``conditions``     combined with AND: ``eq`` compares a field as a string, ``gt`` and ``lt`` as a number; unknown
                   comparators never match
``rules``          applied in order to matching documents: ``scale`` multiplies a field by a constant, ``times``
                   by another field, and ``fill`` replaces a null value; unknown rule types are ignored
``group_field``    the field to group by
``measure_field``  the field to sum; non-numeric values are ignored
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.functions.documents import (
    as_scalar_text,
    filter_json_objects,
    with_computed_column,
)
from changefold.functions.numbers import read_number
from changefold.operators.keyed import broadcast_if_small

TOTALS_KEY = ("panel_id", "edit_id", "group_value")


def get_edit_periods(edits: DataFrame) -> DataFrame:
    """Return edits that open or redefine a panel, with ``ended`` set to the time of the panel's next edit, if any."""
    next_edit_time = F.lead("edited_at").over(
        Window.partitionBy("panel_id").orderBy("edited_at", "edit_id")
    )
    return edits.withColumn("ended", next_edit_time).dropna(subset=["coll_name"])


def compute_totals_by_edit(events: DataFrame, edits: DataFrame) -> DataFrame:
    """Compute ``n_documents`` and ``total`` per ``TOTALS_KEY``.

    Each edit covers the matching documents received while it was in effect.
    """
    string_fields = F.transform_values(
        "document", lambda _, value: as_scalar_text(value)
    )
    documents_df = with_computed_column(
        filter_json_objects(events, F.col("full_document")), "fields", string_fields
    )
    received_at = F.col("received_at")
    fields = F.col("fields")
    is_effective = (received_at >= F.col("edited_at")) & ~(
        received_at >= F.col("ended")
    ).eqNullSafe(True)
    joined_df = documents_df.select("coll_name", received_at, fields).join(
        broadcast_if_small(get_edit_periods(edits)), "coll_name"
    )
    matches_conditions = F.forall(
        F.coalesce("conditions", F.array()),
        lambda condition: _evaluate_condition(fields, condition),
    )
    transformed_fields = F.aggregate(
        F.coalesce("rules", F.array()), fields, _apply_rule
    )
    transformed_df = with_computed_column(
        joined_df.filter(is_effective & matches_conditions),
        "fields",
        transformed_fields,
    )
    return transformed_df.groupBy(
        "panel_id", "edit_id", fields[F.col("group_field")].alias("group_value")
    ).agg(
        F.count("*").alias("n_documents"),
        F.sum(read_number(fields[F.col("measure_field")])).alias("total"),
    )


def _evaluate_condition(fields: Column, condition: Column) -> Column:
    value = fields[condition["field_name"]]
    comparator = condition["comparator"]
    operand = condition["operand"]
    return (
        F.when(comparator == "eq", value == operand)
        .when(comparator == "gt", read_number(value) > read_number(operand))
        .when(comparator == "lt", read_number(value) < read_number(operand))
    )


def _apply_rule(fields: Column, rule: Column) -> Column:
    name = rule["field_name"]
    rule_type = rule["rule_type"]
    operand = rule["operand"]
    product = read_number(fields[name]) * read_number(
        F.when(rule_type == "times", fields[operand]).otherwise(operand)
    )
    value = F.when(rule_type == "fill", F.coalesce(fields[name], operand)).otherwise(
        product.cast("string")
    )
    updated_fields = F.map_concat(
        F.map_filter(fields, lambda key, _: key != name), F.create_map(name, value)
    )
    return F.when(
        name.isNotNull() & rule_type.isin("scale", "times", "fill"), updated_fields
    ).otherwise(fields)
