"""Test batch-written tables and working directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from changefold.folders import (
    discarding_intermediates,
    keeps_only_result,
    materialize,
    new_work_path,
)
from changefold.session import session_setting
from changefold.sinks import tables
from changefold.sinks.tables import (
    BatchTable,
    CompactingTable,
    StagingTable,
    KeyedTable,
)
from changefold.streaming.job import await_idle
from tests.building import make_dataframe
from tests.comparing import collect_tuples

SCHEMA = "key string, value int"


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    was_written = [
        table.append(make_dataframe(spark, SCHEMA, [("a", value)]), batch_id)
        for value, batch_id in enumerate([0, 1, 1])
    ]
    assert was_written == [True, True, False]
    assert collect_tuples(table.read()) == [("a", 0), ("a", 1)]


def test_append_raises_on_checkpoint_mismatch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.append(make_dataframe(spark, SCHEMA, [("a", 0)]), batch_id=5)
    with pytest.raises(ValueError, match="another checkpoint"):
        table.append(make_dataframe(spark, SCHEMA, [("b", 1)]), batch_id=0)
    assert collect_tuples(table.read()) == [("a", 0)]


def test_failed_write_preserves_previous_version_and_can_be_retried(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.replace(make_dataframe(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            table.read().withColumn("value", F.raise_error("disk full").cast("int"))
        )
    assert collect_tuples(table.read()) == [("a", 1)]

    table.replace(table.read().withColumn("value", F.col("value") + 1))
    assert collect_tuples(table.read()) == [("a", 2)]
    assert collect_tuples(table.read_before(1)) == [("a", 1)]


def test_partition_values_round_trip(spark, tmp_path):
    rows = [("", 0), (" a/b=%c ", 1), ("007", 2), ("A", 3), ("a", 4)]
    table = BatchTable(spark, str(tmp_path), partition_by=["key"])
    table.append(make_dataframe(spark, SCHEMA, rows[:0]))
    assert collect_tuples(table.read()) == []
    table.append(make_dataframe(spark, SCHEMA, rows))
    assert collect_tuples(table.read()) == rows


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        BatchTable(spark, str(tmp_path / "missing")).read()


def test_keyed_table_matches_dict_model_after_auto_compaction(spark, tmp_path):
    table, model = KeyedTable(spark, str(tmp_path), ["key"]), {}
    for batch_id in range(18):
        changes = {
            None: batch_id,
            f"k{batch_id % 5}": batch_id,
            f"k{(batch_id + 2) % 5}": None,
        }
        table.upsert(
            make_dataframe(spark, SCHEMA, list(changes.items())).coalesce(1),
            batch_id,
            F.col("value").isNull(),
        )
        model |= changes

    assert dict(collect_tuples(table.read())) == {
        key: value for key, value in model.items() if value is not None
    }
    scanned_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert scanned_dirs == {"_batch=0-7", "_batch=8-15", "_batch=16", "_batch=17"}
    assert {Path(path).name for path in table.superseded_paths()} == {
        f"_batch={batch_id}" for batch_id in range(16)
    }


def test_lookup_returns_state_before_given_batch_even_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_dataframe(spark, SCHEMA, [("a", 1), ("b", 1), (None, 1)]))
    table.upsert(make_dataframe(spark, SCHEMA, [("a", 2)]))
    table.compact()

    keys_df = make_dataframe(spark, "key string", [("a",), (None,), ("a",)])
    assert table.lookup(keys_df, before=0) is None
    assert collect_tuples(table.lookup(keys_df, before=1)) == [(None, 1), ("a", 1)]
    assert collect_tuples(table.lookup(keys_df, before=2)) == [(None, 1), ("a", 2)]


def test_partitioned_table_reads_compacted_and_uncompacted_batches(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], order=["value"], partition_by=["key"]
    )
    table.upsert(make_dataframe(spark, SCHEMA, [("a", 1), ("b", 1)]))
    table.upsert(make_dataframe(spark, SCHEMA, [("b", 5)]), remove_if=F.lit(True))
    table.compact()
    table.upsert(make_dataframe(spark, SCHEMA, [("b", 3), ("c", 3)]))
    assert collect_tuples(table.read()) == [("a", 1), ("c", 3)]


def test_lookup_by_value_returns_only_current_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_dataframe(spark, SCHEMA, [("a", 1), ("b", 1), ("c", 2)]))
    table.upsert(make_dataframe(spark, SCHEMA, [("a", 2), ("c", 1)]))
    assert collect_tuples(
        table.lookup(make_dataframe(spark, "value int", [(1,)]), before=2)
    ) == [("b", 1), ("c", 1)]


def test_stale_upsert_does_not_overwrite_newer_row(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], order=["value"])
    for value in (2, 1):
        table.upsert(make_dataframe(spark, SCHEMA, [("a", value)]))
    assert collect_tuples(table.read()) == [("a", 2)]


def test_intermediate_tables_use_checkpoint_dir_and_only_scoped_ones_are_removed(
    spark, tmp_path
):
    with session_setting(
        spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    ):
        with session_setting(spark, "spark.checkpoint.dir", str(tmp_path)):
            assert new_work_path(spark, "job").startswith(str(tmp_path))
            retained_df = materialize(spark.range(3))
            paths_before = set(tmp_path.rglob("*"))
            with discarding_intermediates(spark):
                assert materialize(retained_df).count() == 3
                assert set(tmp_path.rglob("*")) > paths_before
    assert set(tmp_path.rglob("*")) == paths_before


def test_new_work_path_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_path(SimpleNamespace(conf={}, sparkContext=mock_context), "job")


def test_keeps_only_result_removes_intermediate_tables(spark):
    work_dir = Path(new_work_path(spark, "any")).parent
    paths_before = set(work_dir.glob("*"))
    result_df = keeps_only_result(lambda df: materialize(materialize(df)))(
        spark.range(3)
    )
    assert result_df.count() == 3 and len(set(work_dir.glob("*")) - paths_before) == 1


def test_compaction_bounds_batch_directory_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_MERGE_FAN_IN", 3)
    monkeypatch.setattr(tables, "_GRACE_BATCHES", 2)
    table = CompactingTable(spark, str(tmp_path))
    for batch_id in range(30):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert len(list(tmp_path.glob("_batch=*"))) <= 12
    assert not table.append(spark.range(5), 29)
    assert collect_tuples(table.read()) == [(batch_id,) for batch_id in range(30)]
    assert str(tmp_path / "_retired/_batch=0") in table.superseded_paths()


def test_staging_table_retires_consumed_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_GRACE_BATCHES", 1)
    table = StagingTable(spark, str(tmp_path / "rows"))
    consumed_rows = []
    writer = table.read_stream(spark.range(0).schema).writeStream.option(
        "checkpointLocation", str(tmp_path / "done")
    )
    query = writer.foreachBatch(
        lambda batch_df, _: consumed_rows.extend(collect_tuples(batch_df))
    ).start()
    for batch_id in range(10):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        await_idle([query])
    query.stop()
    assert consumed_rows == [(batch_id,) for batch_id in range(10)]
    assert len(list(tmp_path.glob("rows/_batch=*"))) <= 4
