"""Test Extended JSON conversion against a recursive Python reference, and test file exports."""

import json
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from changefold.operators.exports import simplify_json
from changefold.queries import collections, indices
from changefold.sources.tables import read_table
from tests.awkward_tables import write_tables
from tests.building import make_dataframe
from tests.comparing import collect_dicts, collect_tuples


def load(text: str) -> object:
    try:
        return json.loads(text, parse_float=Decimal)
    except ValueError:
        return None


def unwrap_value(wrapper: dict) -> object:
    """Return the plain value of a single-field Extended JSON wrapper; raise ValueError if it is invalid."""
    match wrapper:
        case {"$oid": str(text)}:
            return text
        case {"$numberLong": str(text)}:
            return int(text)
        case {"$numberDecimal": str(text)} if re.search(r"\d", text):
            return Decimal(text)
        case {"$date": {"$numberLong": str(text)}}:
            timestamp = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
                milliseconds=int(text)
            )
        case {"$date": str(text)}:
            timestamp = datetime.fromisoformat(text)
        case _:
            raise ValueError(wrapper)
    utc_timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or UTC).astimezone(UTC)
    return utc_timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def to_plain_value(value: object, unwrapped_values: list) -> object:
    if isinstance(value, list):
        return [to_plain_value(item, unwrapped_values) for item in value]
    if not isinstance(value, dict):
        return value
    if list(value) not in (["$oid"], ["$numberLong"], ["$numberDecimal"], ["$date"]):
        return {
            name: to_plain_value(item, unwrapped_values) for name, item in value.items()
        }
    try:
        unwrapped_values.append(unwrap_value(value))
    except ValueError:
        return value
    return unwrapped_values[-1]


def test_wrappers_are_replaced_at_any_depth(spark, any_dir):
    expected = {}
    for line in collect_dicts(read_table(spark, any_dir, "export_lines")):
        if isinstance(document := load(line["line_text"]), dict):
            unwrapped_values = []
            expected[line["line_id"]] = (
                to_plain_value(document, unwrapped_values),
                len(unwrapped_values),
            )
    result = collect_dicts(indices.simplify_json(spark, any_dir))
    assert {
        row["line_id"]: (load(row["plain_text"]), row["n_unwrapped"]) for row in result
    } == expected


def test_simplify_json_is_idempotent(spark, awkward_dir):
    first_pass = indices.simplify_json(spark, awkward_dir).selectExpr(
        "plain_text AS line_text"
    )
    second_pass = collect_dicts(simplify_json(first_pass))
    assert len(second_pass) == first_pass.count()
    assert all(
        row["plain_text"] == row["line_text"] and row["n_unwrapped"] == 0
        for row in second_pass
    )


def test_long_lines_are_fully_converted(spark):
    document = {
        "note": '{\\"' * 100_000,
        "many": [{}] * 20_000,
        "last": {"$numberLong": "1"},
    }
    (row,) = collect_dicts(
        simplify_json(
            make_dataframe(spark, "line_text string", [(json.dumps(document),)])
        )
    )
    assert json.loads(row["plain_text"]) == {**document, "last": 1}


def test_export_writes_json_lines_partitioned_by_collection_and_reads_typed_columns(
    spark, tmp_path
):
    sale = {
        "_id": {"$oid": "s"},
        "userId": {"$numberLong": str(2**53 + 1)},
        "price": {"$numberDecimal": "1.005"},
    }
    user = {
        "timestamp": {"$date": {"$numberLong": "1500"}},
        "accountBalance": " 7 ",
        "price": 1,
    }
    lines = [
        (1, "sales", json.dumps(sale, indent=1)),
        (2, "dummyuser", json.dumps(user)),
        (3, "sales", ""),
    ]
    rows = [dict(zip(["line_id", "coll_name", "line_text"], line)) for line in lines]
    result = indices.simplify_json_export(
        spark, write_tables({"export_lines": rows}, tmp_path), str(tmp_path / "out")
    )

    assert collect_tuples(
        result, "line_id", "doc_id", "user_id", "doc_time", "amount"
    ) == [
        (1, "s", 2**53 + 1, None, Decimal("1.01")),
        (2, None, None, datetime.fromtimestamp(1.5, UTC), Decimal(7)),
    ]
    (part_file,) = (tmp_path / "out" / "coll_name=sales").glob("part-*")
    assert [load(line) for line in part_file.read_text().splitlines()] == [
        to_plain_value(sale, [])
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_collection_export_round_trips_in_columnar_formats(
    spark, awkward_dir, tmp_path, file_format
):
    scanned = collections.scan_collection_files(
        spark, awkward_dir, str(tmp_path / "out"), file_format
    )
    assert collect_tuples(scanned) == collect_tuples(
        read_table(spark, awkward_dir, "sale_docs")
    )
