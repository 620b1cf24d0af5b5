"""Test how often jobs scan their input, using Spark metrics, and that those scans handle edge-case rows."""

import json
from collections.abc import Callable

import pytest
from pyspark.sql import functions as F

from changefold.operators import keyed
from changefold.operators.state import fold_changes
from changefold.operators.timeline import MIN_SLICE_ROWS_SETTING
from changefold.plans.chains import key_by
from changefold.session import session_setting
from changefold.sinks.serving import MirrorSink
from changefold.streaming.connectors import CaptureJob, FeedToIndexJob
from changefold.streaming.state import StateTable
from tests.building import Inbox, make_event, make_dataframe
from tests.comparing import collect_tuples
from tests.instalments import remove_last_commit

N_DOCUMENTS, N_HOT = 1000, 100


@pytest.fixture
def feed(tmp_path) -> Inbox:
    return Inbox(tmp_path, "change_events")


def count_rows_read(spark, action: Callable[[], object]) -> int:
    """Run the action and return the number of rows its stages read from files."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm

    def iter_stages_newest_first():
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stages = (
            sc.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    rows_read = 0
    action()
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        rows_read += stage.inputRecords()
    return rows_read


def test_quarantine_reads_only_unkeyed_records(spark, feed, tmp_path):
    feed.deliver(
        *(
            make_event(n, "insert", str(n), {"userId": n} if n % 100 else {})
            for n in range(N_DOCUMENTS)
        )
    )
    baseline_job = CaptureJob(spark, feed.source, str(tmp_path / "plain"))
    chained_job = CaptureJob(
        spark, feed.source, str(tmp_path / "chained"), chain=key_by("userId")
    )
    assert (
        count_rows_read(spark, chained_job.catch_up)
        - count_rows_read(spark, baseline_job.catch_up)
        == N_DOCUMENTS // 100
    )
    assert sorted(collect_tuples(chained_job.unkeyed.read(), "seq")) == [
        (n,) for n in range(0, N_DOCUMENTS, 100)
    ]
    assert sorted(collect_tuples(chained_job.result(), "seq")) == [
        (n,) for n in range(N_DOCUMENTS) if n % 100
    ]


def test_unkeyed_keyed_and_empty_batches_are_published_exactly_once(
    spark, feed, tmp_path
):
    mirror = MirrorSink("parquet", {"path": str(tmp_path / "mirror")})
    settings = {
        "database": None,
        "collections": (),
        "chain": key_by("userId"),
        "topic_mirror": mirror,
    }
    job = CaptureJob(spark, feed.source, str(tmp_path / "job"), **settings)
    null_namespace = {"db_name": None, "coll_name": None}
    for batch in (
        [
            make_event(1, "insert", "a"),
            make_event(2, "insert", "b", {"userId": None}, **null_namespace),
        ]
        * 2,
        [
            make_event(3, "update", "orphan", {"userId": 1}),
            make_event(4, "insert", None, {"userId": 2}),
        ],
        [
            make_event(5, "update", "a", {"userId": 7}),
            make_event(6, "update", "b", {"userId": ""}, **null_namespace),
        ]
        * 2,
    ):
        feed.deliver(*batch)
        job.catch_up()
    remove_last_commit(job)
    job.catch_up()
    unkeyed_rows = collect_tuples(job.unkeyed.read())
    assert unkeyed_rows == [
        (1, 0, "a", "mass.sales", None, "{}"),
        (2, 0, "b", "", None, '{"userId":null}'),
    ]
    assert collect_tuples(job.result(), "seq", "revision", "topic", "record_key") == [
        (5, 2, "mass.sales", "7"),
        (6, 2, "", ""),
    ]
    assert collect_tuples(spark.read.parquet(str(tmp_path / "mirror")), "key") == [
        ("",),
        ("7",),
    ]


def test_batch_is_scanned_once_for_key_stats_and_once_for_hot_key_events(
    spark, feed, tmp_path
):
    inserts = [make_event(n, "insert", str(n), {"a": n}) for n in range(N_DOCUMENTS)]
    feed.deliver(
        *inserts,
        *(make_event(N_DOCUMENTS + n, "update", "0", {"a": -n}) for n in range(N_HOT)),
    )
    job = FeedToIndexJob(spark, feed.source, str(tmp_path / "job"))
    with session_setting(spark, MIN_SLICE_ROWS_SETTING, "20"):
        # Seven full scans: source read, key stats, hot-key filter, fold, replay, and two topic reads.
        assert count_rows_read(spark, job.catch_up) <= 7 * (N_DOCUMENTS + N_HOT) + 6 * (
            N_HOT + 1
        )
    expected = {str(n): f'{{"a":{n or 1 - N_HOT}}}' for n in range(N_DOCUMENTS)}
    assert dict(collect_tuples(job.result(), "doc_id", "document")) == expected
    assert dict(collect_tuples(job.state.documents(), "doc_id", "document")) == expected


def test_hot_key_with_null_columns_handles_late_duplicate_and_empty_events(
    spark, feed, tmp_path, sliced_keys
):
    def make_hot_key_event(seq: int, operation: str, payload: dict | None) -> dict:
        return make_event(seq, operation, "", payload, coll_name=None)

    job = CaptureJob(spark, feed.source, str(tmp_path / "job"), collections=())
    initial_events = [
        make_hot_key_event(1, "insert", None),
        make_hot_key_event(3, "update", {"a": 3}),
        make_hot_key_event(4, "update", None),
    ]
    for batch in (
        initial_events * 2,
        [
            *initial_events,
            make_hot_key_event(2, "update", {"b": 2}),
            *[make_hot_key_event(5, "update", {"a": 5})] * 3,
        ],
    ):
        feed.deliver(*batch, make_event(0, "insert", None, {}))
        job.catch_up()
    published = [
        (seq, json.loads(text))
        for seq, text in collect_tuples(job.result(), "seq", "record_value")
    ]
    assert published == [(1, {}), (3, {"a": 3}), (4, {"a": 3}), (5, {"a": 5, "b": 2})]
    assert collect_tuples(job.overtaken.read(), "seq") == [(1,), (2,), (3,), (4,)]


def test_key_stats_reports_totals_and_hot_keys_by_row_count_or_weight(spark):
    df = make_dataframe(
        spark,
        "key string, text string",
        [(None, None)] * 11 + [("wide", "x" * 256 * 50), ("plain", "")],
    )
    with session_setting(spark, keyed.TASK_ROWS_SETTING, "40"):
        stats = keyed.compute_key_stats(
            df, ["key"], keyed.row_weight("text"), max_key_rows=10
        )
        empty_stats = keyed.compute_key_stats(
            df.limit(0), ["key"], keyed.row_weight("text")
        )
    assert (stats.n_rows, stats.n_keys, stats.weight, stats.hot_weight) == (
        13,
        3,
        63,
        62,
    )
    assert set(collect_tuples(stats.hot_rows, "key")) == {(None,), ("wide",)}
    assert (
        empty_stats.n_rows,
        empty_stats.n_keys,
        empty_stats.weight,
        empty_stats.hot_weight,
    ) == (0, 0, 0, 0)


def test_large_snapshot_is_written_once_and_reads_prune_patches_column(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("changefold.sinks.tables._BUCKET_ROWS", 32)
    key_exprs = [
        "'mass' AS db_name",
        "'sales' AS coll_name",
        "nullif(string(id), '0') AS doc_id",
    ]
    snapshot_df = spark.range(100).selectExpr(*key_exprs, "'{}' AS document")
    table = StateTable(spark, str(tmp_path))
    assert (
        count_rows_read(spark, lambda: table.start_from(snapshot_df, 0))
        == snapshot_df.count() * 2
    )
    assert len(list(tmp_path.glob("_batch=0/_hash_prefix=*"))) == 4

    table.merge(
        make_dataframe(
            spark,
            "change_events",
            [make_event(1, "update", "1", {"a": 1}), make_event(2, "delete", "2")] * 2,
        ),
        1,
    )
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        table.documents().explain()
    assert "patches#" not in capsys.readouterr().out
    expected = {None: "{}", "1": '{"a":1}', **{str(n): "{}" for n in range(3, 100)}}
    assert dict(collect_tuples(table.documents(), "doc_id", "document")) == expected


def test_stored_digests_are_scanned_once_and_share_one_shuffle_with_changes(
    spark, tmp_path, capsys
):
    inserts = [make_event(n, "insert", str(n), {"a": n}) for n in range(100)]
    fold_changes(make_dataframe(spark, "change_events", inserts)).write.parquet(
        str(tmp_path / "digests")
    )
    updates_df = make_dataframe(
        spark,
        "change_events",
        [make_event(100 + n, "update", str(n), {"b": n}) for n in range(100)],
    )
    with session_setting(spark, keyed.TASK_ROWS_SETTING, "40"):
        fold_changes(
            updates_df, earlier=spark.read.parquet(str(tmp_path / "digests"))
        ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize("fields", [None, ["other"]])
def test_unrelated_batch_preserves_edge_case_digests(spark, fields):
    events = [
        make_event(1, "update", "orphan", {"a": None, "": [1]}, removed=["b"]),
        make_event(2, "delete", "gone"),
        make_event(3, "update", "gone", {"a": 3}),
        make_event(4, "insert", "", db_name=None, coll_name=None),
        make_event(5, "update", "", db_name=None, coll_name=None),
        make_event(6, "update", "idle"),
    ]
    previous_digests_df = fold_changes(
        make_dataframe(spark, "change_events", events * 2)
    )
    digests_df = fold_changes(
        make_dataframe(spark, "change_events", [make_event(7, "insert", None, {})]),
        fields,
        previous_digests_df,
    )
    patches = F.transform(
        "patches",
        lambda p: F.concat_ws(":", p["name"], p["seq"], F.to_json(p["value"])),
    )
    formatted_df = digests_df.withColumn(
        "patches", F.array_join(F.sort_array(patches), " ")
    )
    assert collect_tuples(
        formatted_df,
        "doc_id",
        "db_name",
        "base_seq",
        "base_document",
        "patches",
        "last_seq",
    ) == [
        ("", None, 4, "{}", "", 5),
        ("gone", "mass", 2, None, "a:3:3", 3),
        ("idle", "mass", None, None, "", 6),
        ("orphan", "mass", None, None, ":1:[1] a:1:null b:1", 1),
    ]
