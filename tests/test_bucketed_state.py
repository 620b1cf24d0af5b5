"""Test keyed tables that are large enough to be bucketed by key hash."""

import pytest
from pyspark.sql import functions as F

from changefold.sinks import tables
from changefold.sinks.tables import KeyedTable
from tests.comparing import collect_tuples


@pytest.fixture(autouse=True)
def tiny_buckets(monkeypatch):
    monkeypatch.setattr(tables, "_BUCKET_ROWS", 16)


def test_lookup_and_read_are_consistent_across_bucket_counts_and_compaction(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(100).selectExpr("id", "'first' AS value"))
    table.upsert(
        spark.range(20).selectExpr("id", "'second' AS value"),
        remove_if=F.col("id") < 10,
    )
    table.upsert(spark.range(3).selectExpr("id", "'third' AS value"))
    assert [
        len(list(tmp_path.glob(f"_batch={batch_id}/_hash_prefix=*")))
        for batch_id in range(3)
    ] == [8, 2, 0]

    key_ranges = {"third": range(3), "second": range(10, 20), "first": range(20, 100)}
    expected = {key: value for value, keys in key_ranges.items() for key in keys}
    assert dict(collect_tuples(table.lookup(spark.range(200), before=3))) == expected
    table.compact()
    assert dict(collect_tuples(table.read())) == expected
    assert dict(collect_tuples(table.lookup(spark.range(0, 22, 7), before=3))) == {
        0: "third",
        14: "second",
        21: "first",
    }
    assert table.lookup(spark.range(0), before=3).isEmpty()
    assert list(tmp_path.glob("_staging/*")) == []


def test_lookup_prunes_unrelated_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(100).selectExpr("id", "id * 2 AS value"))
    hash_prefix = (
        spark.range(7, 8).select(F.shiftrightunsigned(F.xxhash64("id"), 61)).first()[0]
    )
    other_bucket_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name != f"_hash_prefix={hash_prefix:03b}"
    ]
    for file in other_bucket_files:
        # Deliberately corrupt the file so that the lookup fails if it reads it.
        file.write_bytes(b"unreadable")
    assert other_bucket_files and collect_tuples(
        table.lookup(spark.range(7, 8), before=1)
    ) == [(7, 14)]


def test_lookup_handles_all_null_keys_and_empty_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["store", "day"], lookup_by=["store"])
    table.upsert(
        spark.range(100).selectExpr(
            "string(NULL) AS store", "id AS day", "1 AS n_sales"
        )
    )
    assert (
        table.lookup(
            spark.range(1).selectExpr("string(NULL) AS store"), before=1
        ).count()
        == 100
    )
    assert table.lookup(
        spark.range(30).selectExpr("string(id) AS store"), before=1
    ).isEmpty()
