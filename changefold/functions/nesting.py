"""Support for JSON that exceeds the Spark parser's nesting limit of 1,000 levels.

Each object or array nested deeper than ``MAX_NESTING_DEPTH`` is replaced by an object with a single reserved field,
``ENCODED_VALUE_FIELD``, containing its hex-encoded JSON text. The result can be parsed and has the same fields and
types down to that depth. ``to_json_text`` restores the original values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_NESTING_DEPTH = 200
ENCODED_VALUE_FIELD = "$changefoldFoldedValue"

_OPENING = f'{{"{ENCODED_VALUE_FIELD}":"'
_CLOSING = '"}'
# A token is a single bracket or the text between two brackets. Brackets inside strings are ignored.
_TOKEN_PATTERN = r'(?s)(?:[^"{}\[\]]++|"(?:[^"\\]++|\\.)*+")++|.'

# Single non-recursive pass over the tokens. ``band`` is the current segment: the text of the value opened at the
# latest multiple of ``MAX_NESTING_DEPTH``, with its own deeply nested values replaced. ``outer`` is the stack of
# enclosing segments. Each segment is validated when it closes; a parse failure propagates null to the result.
_ENCODE_NESTED_SQL = f"""json -> aggregate(
    regexp_extract_all(json, r'{_TOKEN_PATTERN}', 0),
    cast((0, 1, 1, '', array()) AS struct<depth: int, at: int, start: int, band: string, outer: array<string>>),
    (s, token) -> CASE
        WHEN token IN ('{{', '[') AND s.depth > 0 AND s.depth % {MAX_NESTING_DEPTH} = 0 THEN named_struct(
            'depth', s.depth + 1, 'at', s.at + 1, 'start', if(s.depth = {MAX_NESTING_DEPTH}, s.at, s.start),
            'band', token, 'outer', concat(array(s.band), s.outer))
        WHEN token IN ('}}', ']') AND s.depth > 1 AND s.depth % {MAX_NESTING_DEPTH} = 1 THEN named_struct(
            'depth', s.depth - 1, 'at', s.at + 1, 'start', s.start,
            'band', s.outer[0] || CASE
                WHEN try_parse_json(s.band || token) IS NULL THEN NULL
                WHEN s.depth > {MAX_NESTING_DEPTH + 1} THEN '[]'
                ELSE '{_OPENING}' || hex(substring(json, s.start, s.at - s.start + 1)) || '{_CLOSING}' END,
            'outer', slice(s.outer, 2, size(s.outer)))
        ELSE named_struct(
            'depth', s.depth + int(token IN ('{{', '[')) - int(token IN ('}}', ']')), 'at', s.at + length(token),
            'start', s.start, 'band', s.band || token, 'outer', s.outer) END,
    s -> if(s.depth = 0, s.band, NULL))"""

_DECODE_NESTED_SQL = rf"""json -> if(NOT contains(json, '{_OPENING}'), json, array_join(transform(
    split(regexp_replace(json, r'\Q{_OPENING}\E([0-9A-F]++)\Q{_CLOSING}\E', '\n$1\n'), '\n'),
    (piece, number) -> if(number % 2 = 0, piece, string(unhex(piece)))), ''))"""


def folded(text: Column) -> Column:
    """Hex-encode deeply nested values so Spark can parse the JSON. Invalid JSON yields null or unparsable text."""
    return _apply_sql_lambda(_ENCODE_NESTED_SQL, text)


def to_json_text(value: Column) -> Column:
    """Serialize a document or variant to JSON, restoring any hex-encoded nested values."""
    return _apply_sql_lambda(_DECODE_NESTED_SQL, F.to_json(value))


def get_encoded_json(value: Column) -> Column:
    """Return the original JSON text of a hex-encoded nested value, or null for any other variant."""
    return F.unhex(
        F.try_variant_get(value, f'$["{ENCODED_VALUE_FIELD}"]', "string")
    ).cast("string")


def _apply_sql_lambda(lambda_sql: str, argument: Column) -> Column:
    return F.call_function("transform", F.array(argument), F.expr(lambda_sql))[0]
