"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run a query in DuckDB, registering the tables it references in ``data_dir`` as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(query).to_arrow_table()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows of a DataFrame as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sort_nulls_first(tuple(row.values()) for row in collect_dicts(selected_df))


def sort_nulls_first(rows) -> list[tuple]:
    """Sort tuples in ascending order with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(
    actual: pa.Table, expected: pa.Table, json_columns: Sequence[str] = ()
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order.

    ``json_columns`` are compared as JSON, and floating-point values with a tolerance of 1e-9.
    """
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _canonicalize_rows(actual, json_columns),
        _canonicalize_rows(expected, json_columns),
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def _canonicalize_rows(table: pa.Table, json_columns: Sequence[str]) -> list[list]:
    def canonicalize(column: str, value: object) -> object:
        if column in json_columns and value is not None:
            return json.dumps(
                json.loads(value, parse_float=parse_number), sort_keys=True
            )
        return value

    def parse_number(text: str) -> float | int:
        """Parse a JSON float, converting whole numbers to int so they compare exactly in any notation."""
        return int(Decimal(text)) if float(text).is_integer() else float(text)

    def sort_key(row: list) -> tuple:
        float_mask = [pa.types.is_floating(field.type) for field in table.schema]
        exact_values = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        return exact_values, [
            f"{value or 0:.6e}" for value, is_float in zip(row, float_mask) if is_float
        ]

    return sorted(
        ([canonicalize(*cell) for cell in row.items()] for row in table.to_pylist()),
        key=sort_key,
    )


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
