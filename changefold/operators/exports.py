"""Convert Extended JSON exports to plain JSON by unwrapping ids, dates and numbers such as ``{"$oid": ...}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions.documents import (
    JSON_STRING_PATTERN,
    evaluate_once,
    filter_json_objects,
    with_computed_column,
)
from changefold.functions.times import format_iso_timestamp, read_instant

_WRAPPER_PREFIX_PATTERN = (
    r'\{\s*+"(?:\$|\\u0024)(?:oid|numberLong|numberDecimal|date)"\s*+:\s*+'
)
_WRAPPER_PATTERN = rf"{_WRAPPER_PREFIX_PATTERN}(?:{JSON_STRING_PATTERN}|{_WRAPPER_PREFIX_PATTERN}{JSON_STRING_PATTERN}\s*+\}})\s*+\}}"
# A token is a wrapper or a span without one. Strings match whole, so their content is never read as a wrapper.
_TOKEN_PATTERN = rf'{_WRAPPER_PATTERN}|(?:[^"{{]++|{JSON_STRING_PATTERN}|(?!{_WRAPPER_PATTERN})\{{)++'

# Epoch millisecond bounds for years 1 to 9999, which fit the four-digit ISO 8601 year format.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def simplify_json(lines: DataFrame, text_column: str = "line_text") -> DataFrame:
    """Keep the lines containing a JSON object, adding the unwrapped ``plain_text`` and the count ``n_unwrapped``.

    Wrappers are replaced directly in the text, at any depth. This preserves numeric precision and leaves
    everything else unchanged, including malformed wrappers.
    """
    objects = filter_json_objects(lines, F.col(text_column)).drop("document")
    return with_computed_column(objects, "pieces", _pieces(F.col(text_column))).select(
        *lines.columns,
        _join_tokens(F.col("pieces")).alias("plain_text"),
        F.size(F.array_compact("pieces.plain")).cast("bigint").alias("n_unwrapped"),
    )


def unwrap_extended_json(text: Column) -> Column:
    """Replace the wrappers in valid JSON text, using the same rules as ``simplify_json``."""
    return _join_tokens(_pieces(text))


def _pieces(text: Column) -> Column:
    def convert_token(token: Column) -> Column:
        unwrapped = F.when(token.rlike(rf"^{_WRAPPER_PATTERN}\z"), _unwrap_value(token))
        return F.struct(token.alias("original"), unwrapped.alias("plain"))

    return F.transform(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), convert_token
    )


def _join_tokens(tokens: Column) -> Column:
    return F.array_join(
        F.transform(
            tokens, lambda token: F.coalesce(token["plain"], token["original"])
        ),
        "",
    )


def _unwrap_value(wrapper_text: Column) -> Column:
    """Return a wrapper's value as plain JSON text, or null if it cannot be parsed."""

    def convert(wrapper: Column) -> Column:
        def get_string(*path: str) -> Column:
            return F.try_variant_get(
                wrapper, "$" + "".join(f'["{key}"]' for key in path), "string"
            )

        object_id = F.to_json(F.try_variant_get(wrapper, '$["$oid"]', "variant"))
        millis = _to_json_number(get_string("$date", "$numberLong"), r"\d+").try_cast(
            "bigint"
        )
        timestamp = F.coalesce(
            read_instant(get_string("$date")),
            F.when(millis.between(*_MILLIS_RANGE), F.timestamp_millis(millis)),
        )
        return F.coalesce(
            F.when(object_id.startswith('"'), object_id),
            _to_json_number(get_string("$numberLong"), r"\d+"),
            _to_json_number(
                get_string("$numberDecimal"), r"\d+(\.\d+)?([eE][+-]?\d+)?"
            ),
            evaluate_once(
                timestamp,
                lambda ts: F.concat(
                    F.lit('"'),
                    F.when(ts.isNotNull(), format_iso_timestamp(ts)),
                    F.lit('"'),
                ),
            ),
        )

    return evaluate_once(F.try_parse_json(wrapper_text), convert)


def _to_json_number(text: Column, pattern: str) -> Column:
    """Convert optionally signed text matching ``pattern`` to a JSON number, which has no plus sign or leading zeros."""
    return F.when(
        text.rlike(rf"^[+-]?{pattern}\z"),
        F.regexp_replace(text, r"^\+?(-?)0*(?=\d)", "$1"),
    )
