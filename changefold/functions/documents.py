"""Helpers for JSON documents with no predefined schema.

A parsed *document* is a ``map<string, variant>`` of its top-level fields. ``document[name]`` is SQL null
for a missing field and a variant null for a field that holds JSON ``null``. A *patch* has the same type;
a key mapped to SQL null in a patch removes that field.

The ``as_*`` functions convert a variant to a typed value, returning null on a type mismatch, so one invalid
field never affects another. Documents may be nested to any depth; serialize them with ``nesting.to_json_text``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions.nesting import MAX_NESTING_DEPTH, folded, to_json_text
from changefold.functions.numbers import read_integer, read_money, read_number
from changefold.functions.times import read_instant

DOCUMENT_TYPE = "map<string,variant>"

# JSON token patterns. The quantifiers are possessive, so long strings need no backtracking stack.
JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
JSON_NUMBER_PATTERN = r"-?\d[\d.eE+-]*+"


class Field(NamedTuple):
    """A mapping from the top-level document field ``name`` to a typed column."""

    column: str
    name: str
    read: Callable[[Column], Column]

    def of(self, document: Column) -> Column:
        """Extract the field's typed value from a document, aliased to its column name."""
        return self.read(document[self.name]).alias(self.column)


def extract_fields(document: Column, fields: Iterable[Field]) -> list[Column]:
    """Extract one typed, aliased column per field."""
    return [field.of(document) for field in fields]


def get_source_names(fields: Iterable[Field]) -> list[str]:
    """Return each field's name in the source document."""
    return [field.name for field in fields]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def parse_document(text: Column) -> Column:
    """Parse text into a document, or null unless it is exactly one JSON object. ``with_document`` is faster."""
    return evaluate_once(
        _sealed(text), lambda parsed: _extract_verified(parsed, text, DOCUMENT_TYPE)
    )


def with_computed_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so downstream filters reuse it instead of recomputing it."""
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def with_document(
    df: DataFrame,
    text: Column,
    name: str = "document",
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Add a document column parsed from ``text``. It is null unless the text is exactly one JSON object.

    If ``only`` is given, the column is a struct of just those fields, which is cheaper and accessed the same way.
    """
    schema = (
        DOCUMENT_TYPE
        if only is None
        else "struct<" + ",".join(f"`{field}`:variant" for field in only) + ">"
    )
    parsed_df = with_computed_column(
        df.withColumn("_text", text), "_sealed", _sealed(F.col("_text"))
    )
    return with_computed_column(
        parsed_df, name, _extract_verified(F.col("_sealed"), F.col("_text"), schema)
    ).drop("_text", "_sealed")


def filter_json_objects(
    df: DataFrame, text: Column, only: Sequence[str] | None = None
) -> DataFrame:
    """Keep rows where ``text`` is a JSON object and add the parsed object as ``document``."""
    return with_document(df, text, only=only).filter(F.col("document").isNotNull())


def empty_if_null(document: Column) -> Column:
    """Replace a null document with an empty one."""
    return F.coalesce(document, F.create_map().cast(DOCUMENT_TYPE))


def apply_patch(document: Column, patch: Column) -> Column:
    """Upsert the patch's fields into a document, removing those set to SQL null."""
    return F.map_concat(
        F.map_filter(document, lambda name, _: ~F.map_contains_key(patch, name)),
        F.map_filter(patch, lambda _, value: value.isNotNull()),
    )


def drop_fields(document: Column, names: Sequence[str]) -> Column:
    """Drop the given top-level fields from a document."""
    return F.map_filter(document, lambda name, _: ~name.isin(list(names)))


def select_fields(document: Column, names: Sequence[str]) -> Column:
    """Keep only the given top-level fields of a document."""
    return F.map_filter(document, lambda name, _: name.isin(list(names)))


def with_field(document: Column, path: Sequence[str], value: Column) -> Column:
    """Set a variant at a field path, creating intermediate objects as needed. A null document stays null."""
    name, *subpath = path
    if subpath:
        value = F.to_variant_object(
            with_field(
                empty_if_null(document[name].try_cast(DOCUMENT_TYPE)), subpath, value
            )
        )
    return F.map_concat(drop_fields(document, [name]), F.create_map(F.lit(name), value))


def join_sorted_names(names: Column) -> Column:
    """Sort an array of names by code point and join them with commas."""
    return F.array_join(F.sort_array(names), ",")


def field_names(document: Column) -> Column:
    """Return a document's top-level field names as a sorted, comma-separated string."""
    return join_sorted_names(F.map_keys(document))


def value_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    # Map the first three letters of each parsed Spark type to its JSON type.
    json_types = F.expr(
        "map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number', "
        "'BOO', 'boolean', 'OBJ', 'object', 'ARR', 'array', 'VOI', 'null')"
    )
    return json_types[F.substring(F.schema_of_variant(value), 1, 3)]


def has_value(value: Column) -> Column:
    """Check whether a field is present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def is_long(value: Column) -> Column:
    """Check whether a value is a 64-bit integer written without a fraction or exponent."""
    return F.schema_of_variant(value) == "BIGINT"


def as_text(value: Column) -> Column:
    """Extract the value of a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_identifier(value: Column) -> Column:
    """Cast a JSON string or integer to a string identifier."""
    spark_type = F.schema_of_variant(value)
    is_integral_decimal = spark_type.endswith(",0)")
    return F.when(
        spark_type.isin("STRING", "BIGINT") | is_integral_decimal,
        value.try_cast("string"),
    )


def as_scalar_text(value: Column) -> Column:
    """Cast a JSON string, number or boolean to a string."""
    return F.when(
        value_type(value).isin("string", "number", "boolean"), value.try_cast("string")
    )


def as_numeric_text(value: Column) -> Column:
    """Cast a JSON string or number to a string, the storage format for monetary amounts and coordinates."""
    return F.when(value_type(value).isin("string", "number"), value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Cast an unquoted JSON number to a double."""
    return F.when(value_type(value) == "number", value.try_cast("double"))


def as_double(value: Column) -> Column:
    """Parse a quoted or unquoted number as a finite double."""
    return read_number(value.try_cast("string"))


def as_long(value: Column) -> Column:
    """Parse a quoted or unquoted whole number as a 64-bit integer."""
    return F.when(is_long(value), value.try_cast("bigint")).otherwise(
        read_integer(value.try_cast("string"))
    )


def as_money(value: Column) -> Column:
    """Parse a quoted or unquoted amount as a decimal rounded to two places."""
    return read_money(value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean. Strings such as ``"true"`` return null."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_instant(value: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, defaulting to UTC if it has no offset."""
    return read_instant(value.try_cast("string"))


def as_text_list(value: Column) -> Column:
    """Cast a JSON array to an array of strings."""
    return value.try_cast("array<string>")


def describe_value(value: Column) -> list[Column]:
    """Expand a variant into the columns ``value_type``, ``value_text``, ``value_number`` and ``value_json``."""
    json_type = value_type(value)
    return [
        json_type.alias("value_type"),
        F.when(json_type.isin("string", "boolean"), value.try_cast("string")).alias(
            "value_text"
        ),
        as_number(value).alias("value_number"),
        to_json_text(value).alias("value_json"),
    ]


def json_equals(left: Column, right: Column) -> Column:
    """Check two variants for null-safe JSON equality, comparing numbers by value and ignoring field order."""

    def tokenize(text: Column) -> Column:
        return F.regexp_extract_all(
            text, F.lit(f"{JSON_STRING_PATTERN}|{JSON_NUMBER_PATTERN}|."), 0
        )

    def tokens_equal(left_token: Column, right_token: Column) -> Column:
        # Serializing a variant sorts its fields and trims its decimals; only doubles have a second representation.
        is_double = F.concat_ws(" ", left_token, right_token).rlike(r"E|\.0( |$)")
        doubles_equal = is_double & (
            left_token.try_cast("double") == right_token.try_cast("double")
        )
        return F.coalesce((left_token == right_token) | doubles_equal, F.lit(False))

    left_text = F.to_json(left)
    right_text = F.to_json(right)
    all_tokens_equal = F.array_min(
        F.zip_with(tokenize(left_text), tokenize(right_text), tokens_equal)
    )
    return left_text.eqNullSafe(right_text) | F.coalesce(all_tokens_equal, F.lit(False))


def quote_numbers(text: Column) -> Column:
    """Quote every number in valid JSON text, so parsing preserves its original formatting."""
    return F.regexp_replace(
        text,
        rf'\G((?:[^"\d-]++|{JSON_STRING_PATTERN})*+)({JSON_NUMBER_PATTERN})',
        '$1"$2"',
    )


def _sealed(text: Column) -> Column:
    """Parse text wrapped in the JSON array ``[text, hash(text)]``, so trailing content can be detected.

    Spark's parser stops after the first value and ignores the rest. The hash is the second element only if the
    text contains exactly one value. If parsing fails and the text may be too deeply nested, retry with ``folded``.
    """
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
    )
    may_exceed_depth = F.regexp_count(text, F.lit(r"[\[{]")) > MAX_NESTING_DEPTH
    return F.coalesce(
        F.try_parse_json(wrapped),
        F.when(may_exceed_depth, F.try_parse_json(folded(wrapped))),
    )


def _extract_verified(parsed: Column, text: Column, schema: str) -> Column:
    checksum_matches = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(checksum_matches, F.try_variant_get(parsed, "$[0]", schema))
