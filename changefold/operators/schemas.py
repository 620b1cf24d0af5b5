"""Schema profiling for topic documents: schema inference, mappings, drift and type conflicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.folders import materialize
from changefold.functions.documents import (
    DOCUMENT_TYPE,
    as_text,
    evaluate_once,
    is_long,
    value_type,
    with_computed_column,
    drop_fields,
)
from changefold.functions.nesting import folded, get_encoded_json
from changefold.functions.sketches import distinct_sketch
from changefold.operators.indices import index_name
from changefold.operators.keyed import lookup_join
from changefold.operators.records import parse_record_documents
from changefold.operators.timeline import RunningAggregate, Timeline
from changefold.schema import ARRIVAL_ORDER, CROSS_TOPIC_ORDER


def infer_schema(records: DataFrame, group_col: str = "topic") -> DataFrame:
    """Infer a merged schema per group: each top-level field's type, occurrence count and whether it is optional.

    Longs and doubles merge to ``double``; any other mix of types is ``variant``.
    """
    fields = parse_record_documents(records).select(
        group_col,
        F.posexplode_outer("document").alias("position", "field_name", "value"),
    )
    value, field_type = F.col("value"), F.col("kind")
    typed_fields = fields.withColumn("kind", value_type(value)).withColumn(
        "kind",
        F.when(field_type != "number", field_type)
        .when(is_long(value), "long")
        .otherwise("double"),
    )
    # Count each record at its first field, or its null row if it is empty, to avoid a second pass over the records.
    type_counts = typed_fields.groupBy(group_col, "field_name", "kind").agg(
        F.count("*").alias("n"),
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("n_leading"),
    )
    field_stats = type_counts.groupBy(group_col, "field_name").agg(
        F.sort_array(F.collect_list(F.when(field_type != "null", field_type))).alias(
            "kinds"
        ),
        F.sum("n").alias("n_present"),
        F.bool_or(field_type == "null").alias("has_null"),
        F.sum(F.sum("n_leading"))
        .over(Window.partitionBy(group_col))
        .alias("n_records"),
    )
    observed_types = F.col("kinds")
    merged_type = (
        F.when(F.size(observed_types) == 0, "null")
        .when(F.size(observed_types) == 1, observed_types[0])
        .when(observed_types == F.lit(["double", "long"]), "double")
        .otherwise("variant")
    )
    is_optional = F.col("has_null") | (F.col("n_present") < F.col("n_records"))
    return field_stats.dropna(subset=["field_name"]).select(
        group_col,
        "field_name",
        merged_type.alias("field_type"),
        "n_present",
        is_optional.alias("is_optional"),
    )


def describe_mapping(indexed_records: DataFrame) -> DataFrame:
    """Count documents per ``index_name``, field path and JSON type, including nested fields at any depth.

    ``indexed_records`` has one ``record_value`` per document. Array elements use the array's path plus ``[]``.
    """
    top_level_fields = drop_fields(F.col("document"), ["_id"])
    # The number of opening brackets is an upper bound on the nesting depth.
    max_depth = F.regexp_count("record_value", F.lit(r"[\[{]"))
    field_paths = parse_record_documents(indexed_records).select(
        "index_name", F.inline(_extract_paths_and_types(top_level_fields, max_depth))
    )
    return field_paths.groupBy("index_name", "field_path", "field_type").agg(
        F.count("*").alias("n_docs")
    )


def infer_schema_versions(records: DataFrame) -> DataFrame:
    """Version each topic's distinct schemas in order of first appearance, under the subject ``<topic>-value``."""
    typed_fields = F.map_entries(
        F.transform_values("document", lambda _, value: value_type(value))
    )
    signature = F.array_join(
        F.transform(
            F.sort_array(typed_fields),
            lambda field: F.concat_ws(":", field["key"], field["value"]),
        ),
        ",",
    )
    schemas = (
        with_computed_column(parse_record_documents(records), "signature", signature)
        .groupBy("topic", "signature")
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
            F.count("*").alias("n_records"),
        )
    )
    schemas = materialize(schemas.select("topic", "signature", "first.*", "n_records"))
    versioned = Timeline.of(schemas, ["topic"], ARRIVAL_ORDER).scan(
        schemas, version=RunningAggregate("sum", F.lit(1))
    )
    return versioned.select(
        F.concat("topic", F.lit("-value")).alias("subject"),
        "version",
        "signature",
        F.col("record_time").alias("first_time"),
        F.col("partition_no").alias("first_partition"),
        F.col("record_offset").alias("first_offset"),
        "n_records",
    )


def find_mapping_conflicts(records: DataFrame) -> DataFrame:
    """Find values whose type conflicts with the index mapping, which is set by each field's first non-null value."""
    field_key = ["index_name", "field_name"]
    observed_types = (
        parse_record_documents(records)
        .select(
            index_name(),
            *CROSS_TOPIC_ORDER,
            F.explode("document").alias("field_name", "value"),
        )
        .filter(~F.is_variant_null("value"))
        .withColumn("found_type", value_type(F.col("value")))
        .drop("value")
    )
    mapping = observed_types.groupBy(*field_key).agg(
        F.min_by("found_type", F.struct(*CROSS_TOPIC_ORDER)).alias("mapped_type"),
        (F.min("found_type") != F.max("found_type")).alias("is_mixed"),
    )
    joined = lookup_join(
        observed_types, materialize(mapping.filter("is_mixed")), field_key, "inner"
    )
    return joined.filter(F.col("found_type") != F.col("mapped_type")).select(
        "topic",
        "partition_no",
        "record_offset",
        "field_name",
        "mapped_type",
        "found_type",
    )


def approx_field_cardinality(records: DataFrame) -> DataFrame:
    """Compute the exact count and approximate distinct count of string values per topic and top-level field."""
    fields = parse_record_documents(records).select(
        "topic", F.explode("document").alias("field_name", "value")
    )
    string_values = fields.select(
        "topic", "field_name", as_text(F.col("value")).alias("text")
    ).dropna(subset=["text"])
    return string_values.groupBy("topic", "field_name").agg(
        F.count("*").alias("n_values"),
        F.theta_sketch_estimate(distinct_sketch(F.col("text"))).alias(
            "distinct_values"
        ),
    )


def _extract_paths_and_types(document: Column, max_depth: Column) -> Column:
    """Return a document's distinct field paths and types using a breadth-first traversal."""

    def build_node(path: Column, raw_value: Column) -> Column:
        return evaluate_once(
            F.coalesce(
                F.try_parse_json(folded(get_encoded_json(raw_value))), raw_value
            ),
            lambda value: F.struct(
                path.alias("field_path"),
                value_type(value).alias("field_type"),
                value.alias("value"),
            ),
        )

    def build_field_nodes(prefix: Column, fields: Column) -> Column:
        return F.transform(
            F.map_entries(fields),
            lambda field: build_node(F.concat(prefix, field["key"]), field["value"]),
        )

    def get_children(parent: Column) -> Column:
        path = parent["field_path"]
        field_type = parent["field_type"]
        value = parent["value"]
        elements = F.transform(
            value.cast("array<variant>"),
            lambda item: build_node(F.concat(path, F.lit("[]")), item),
        )
        fields = build_field_nodes(
            F.concat(path, F.lit(".")), value.cast(DOCUMENT_TYPE)
        )
        return F.when(field_type == "object", fields).when(
            field_type == "array", elements
        )

    def visit_level(acc: Column, _: Column) -> Column:
        level = acc["level"]
        next_level = F.flatten(F.array_compact(F.transform(level, get_children)))
        visited = F.concat(
            acc["found"], F.transform(level, lambda node: node.dropFields("value"))
        )
        return F.when(F.size(level) == 0, acc).otherwise(
            F.struct(next_level.alias("level"), visited.alias("found"))
        )

    entry_schema = "field_path: string, field_type: string"
    initial_state = F.struct(build_field_nodes(F.lit(""), document), F.array()).cast(
        f"struct<level: array<struct<{entry_schema}, value: variant>>, found: array<struct<{entry_schema}>>>"
    )
    return F.aggregate(
        F.sequence(F.lit(1), max_depth),
        initial_state,
        visit_level,
        lambda acc: F.array_distinct(acc["found"]),
    )
