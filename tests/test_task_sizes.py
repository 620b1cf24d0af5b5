"""Task count, not task size, grows with the change feed during folding, replay and indexing."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changefold.operators import history, state
from changefold.plans.chains import INDEX_BY_ID_STEPS, DROP_ID_STEP, key_by
from changefold.session import session_setting
from changefold.streaming import connectors
from changefold.streaming.state import StateTable
from tests.building import Inbox, at_minute, make_event, make_dataframe
from tests.comparing import collect_tuples

N_DOCUMENTS, TASK_ROWS = 600, 40
# A document containing LONG_TEXT uses about a fifth of the target task size.
LONG_TEXT, N_LARGE = "x" * 2000, 200


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with session_setting(spark, "spark.changefold.taskRows", str(TASK_ROWS)):
        yield


@pytest.fixture
def events() -> list[dict]:
    """Return an insert event and a later update event for each document."""
    inserts = [make_event(n, "insert", str(n), {"a": n}) for n in range(N_DOCUMENTS)]
    return inserts + [
        make_event(N_DOCUMENTS + n, "update", str(n), {"b": n})
        for n in range(N_DOCUMENTS)
    ]


def run_until_caught_up(job_class, spark, base_dir, events: list[dict], **job_options):
    stream_input = Inbox(base_dir, "change_events")
    stream_input.deliver(*events)
    return job_class(
        spark, stream_input.source, str(base_dir / "job"), **job_options
    ).catch_up()


def max_records_per_task(job) -> int:
    return (
        job.topics.read()
        .groupBy(F.input_file_name())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def max_documents_per_task(job) -> int:
    return (
        job.result().groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    )


def count_partitions_before_sort(df, capsys) -> int:
    """Return the shuffle partition count before the first sort, or 0 if no hash shuffle precedes it."""
    df.explain()
    exchange_match = re.search(
        r"Exchange hashpartitioning\(.*, (\d+)\)",
        capsys.readouterr().out.rpartition("Sort [")[2],
    )
    return int(exchange_match[1]) if exchange_match else 0


def get_shuffle_keys(df, capsys) -> list[str]:
    """Return the first key column of each hash shuffle, from the last shuffle to the first."""
    df.explain()
    return re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out)


def test_capture_replays_backlog_in_small_tasks(spark, tmp_path, events):
    job = run_until_caught_up(connectors.CaptureJob, spark, tmp_path, events)
    assert max_records_per_task(job) <= 2 * TASK_ROWS
    update_records = sorted(collect_tuples(job.result(), "seq", "record_value"))[
        N_DOCUMENTS:
    ]
    assert update_records == [
        (N_DOCUMENTS + n, f'{{"a":{n},"b":{n}}}') for n in range(N_DOCUMENTS)
    ]


def test_materialize_state_folds_backlog_in_small_tasks(spark, events, capsys):
    documents_df = state.materialize_state(
        make_dataframe(spark, "change_events", events)
    )
    assert count_partitions_before_sort(documents_df, capsys) >= len(events) / TASK_ROWS
    assert dict(collect_tuples(documents_df, "doc_id", "document")) == {
        str(n): f'{{"a":{n},"b":{n}}}' for n in range(N_DOCUMENTS)
    }


def test_index_job_processes_backlog_in_small_tasks(spark, tmp_path, events):
    job = run_until_caught_up(connectors.FeedToIndexJob, spark, tmp_path, events)
    assert max_records_per_task(job) <= 2 * TASK_ROWS
    indexed = dict(collect_tuples(job.result(), "doc_id", "document"))
    assert indexed == {str(n): f'{{"a":{n},"b":{n}}}' for n in range(N_DOCUMENTS)}


def test_index_job_processes_delete_backlog_in_small_tasks(spark, tmp_path, events):
    deletes = [
        make_event(len(events) + n, "delete", str(n)) for n in range(0, N_DOCUMENTS, 2)
    ]
    job = run_until_caught_up(
        connectors.FeedToIndexJob, spark, tmp_path, events + deletes, tombstones=True
    )
    assert max_records_per_task(job) <= 2 * TASK_ROWS
    assert dict(collect_tuples(job.result(), "doc_id", "seq")) == {
        str(n): N_DOCUMENTS + n for n in range(1, N_DOCUMENTS, 2)
    }


def test_state_diff_runs_in_small_tasks(spark, events, capsys):
    diff_df = state.compute_state_diff(
        make_dataframe(spark, "change_events", events),
        at_minute(100),
        at_minute(len(events)),
    )
    assert count_partitions_before_sort(diff_df, capsys) >= len(events) / TASK_ROWS
    expected = [
        (str(n), "changed", "b") if n < 100 else (str(n), "added", None)
        for n in range(N_DOCUMENTS)
    ]
    assert sorted(
        collect_tuples(diff_df, "doc_id", "status", "changed_fields")
    ) == sorted(expected)


def test_backlog_is_compacted_in_small_tasks(spark, events, capsys):
    compacted_df = state.compact_changes(
        make_dataframe(spark, "change_events", events * 2)
    )
    assert (
        count_partitions_before_sort(compacted_df, capsys)
        >= 2 * len(events) / TASK_ROWS
    )
    assert (
        collect_tuples(compacted_df, "net_operation", "n_events")
        == [("replace", 2)] * N_DOCUMENTS
    )


def test_state_table_folds_backlog_with_one_shuffle(spark, tmp_path, events, capsys):
    table = StateTable(spark, str(tmp_path / "state"))
    partial_state_df = table.folded(
        make_dataframe(spark, "change_events", events[N_DOCUMENTS:] * 2), None
    )
    assert get_shuffle_keys(partial_state_df, capsys) == ["doc_id"]
    full_state_df = table.folded(
        make_dataframe(spark, "change_events", events[:N_DOCUMENTS]), partial_state_df
    )
    expected = [(str(n), f'{{"a":{n},"b":{n}}}') for n in range(N_DOCUMENTS)]
    assert sorted(collect_tuples(full_state_df, "doc_id", "base_document")) == sorted(
        expected
    )


def test_hot_key_fold_is_distributed_across_tasks(spark, events, capsys):
    updates = [
        make_event(len(events) + n, "update", "0", {"b": n})
        for n in range(10 * TASK_ROWS)
    ]
    documents_df = state.materialize_state(
        make_dataframe(spark, "change_events", events + updates)
    )
    assert get_shuffle_keys(documents_df, capsys)[-1] == "seq"
    assert (
        dict(collect_tuples(documents_df, "doc_id", "document"))["0"]
        == f'{{"a":0,"b":{len(updates) - 1}}}'
    )


def test_state_diff_uses_one_shuffle(spark, events, capsys):
    diff_df = state.compute_state_diff(
        make_dataframe(spark, "change_events", events * 2),
        at_minute(N_DOCUMENTS),
        at_minute(len(events)),
    )
    assert get_shuffle_keys(diff_df, capsys) == ["doc_id"]
    assert (
        collect_tuples(diff_df, "status", "changed_fields")
        == [("changed", "b")] * N_DOCUMENTS
    )


@pytest.mark.parametrize(
    ("chain", "index_chain"), [((), INDEX_BY_ID_STEPS), (key_by("_id"), [DROP_ID_STEP])]
)
def test_index_is_sorted_and_written_in_small_tasks(
    spark, tmp_path, events, chain, index_chain
):
    updates = [
        make_event(len(events) + n, "update", "0", {"b": n})
        for n in range(10 * TASK_ROWS)
    ]
    job = run_until_caught_up(
        connectors.FeedToIndexJob,
        spark,
        tmp_path,
        events + updates,
        chain=chain,
        index_chain=index_chain,
    )
    assert max_documents_per_task(job) <= TASK_ROWS
    expected = {
        str(n): f'{{"a":{n},"b":{n or len(updates) - 1}}}' for n in range(N_DOCUMENTS)
    }
    assert sorted(collect_tuples(job.result(), "doc_id", "document")) == sorted(
        expected.items()
    )


def test_redelivered_events_are_deduplicated_in_small_tasks(spark, events, capsys):
    versions_df = history.document_versions(
        make_dataframe(spark, "change_events", events * 2)
    )
    assert (
        count_partitions_before_sort(versions_df, capsys) >= 2 * len(events) / TASK_ROWS
    )
    assert get_shuffle_keys(versions_df, capsys) == ["doc_id", "seq"]
    assert sorted(collect_tuples(versions_df, "seq")) == [
        (n,) for n in range(len(events))
    ]


def test_tombstones_are_applied_in_small_tasks(spark, tmp_path, events):
    deletes = [
        make_event(len(events) + n, "delete", str(n)) for n in range(0, N_DOCUMENTS, 10)
    ]
    job = run_until_caught_up(
        connectors.FeedToIndexJob,
        spark,
        tmp_path,
        (events + deletes) * 2,
        tombstones=True,
    )
    assert max_documents_per_task(job) <= TASK_ROWS
    expected = [(str(n), N_DOCUMENTS + n) for n in range(N_DOCUMENTS) if n % 10]
    assert sorted(collect_tuples(job.result(), "doc_id", "seq")) == sorted(expected)


def test_state_diff_keeps_tasks_small_with_hot_key(spark, events):
    updates = [
        make_event(len(events) + n, "update", "0", {"c": n})
        for n in range(10 * TASK_ROWS)
    ]
    feed = events + updates
    diff_df = state.compute_state_diff(
        make_dataframe(spark, "change_events", feed),
        at_minute(N_DOCUMENTS),
        at_minute(len(feed)),
    )
    actual = collect_tuples(
        diff_df.withColumn("task", F.spark_partition_id()),
        "doc_id",
        "changed_fields",
        "task",
    )
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values()) <= TASK_ROWS
    )
    assert sorted(row[:2] for row in actual) == sorted(
        (str(n), "b" if n else "b,c") for n in range(N_DOCUMENTS)
    )


def test_hot_and_regular_keys_are_each_folded_once(spark, events):
    updates = [
        make_event(len(events) + n, "update", "0", {"b": 0})
        for n in range(10 * TASK_ROWS)
    ]
    previous_state_df = state.fold_changes(
        make_dataframe(spark, "change_events", events[:-100])
    )
    state_df = state.fold_changes(
        make_dataframe(spark, "change_events", events[-100:] + updates),
        earlier=previous_state_df,
    )
    documents_df = state.get_current_documents(state_df).select(
        "doc_id", F.to_json("document")
    )
    assert sorted(collect_tuples(documents_df)) == sorted(
        (str(n), f'{{"a":{n},"b":{n}}}') for n in range(N_DOCUMENTS)
    )
    compacted_df = state.compact_changes(
        make_dataframe(spark, "change_events", (events + updates) * 2)
    )
    expected = [(str(n), 2 if n else 2 + len(updates)) for n in range(N_DOCUMENTS)]
    assert sorted(collect_tuples(compacted_df, "doc_id", "n_events")) == sorted(
        expected
    )


def test_long_history_is_replayed_in_slices_of_bounded_size(spark, sliced_keys):
    updates = [
        make_event(n, "update", "0", {"b": n}) for n in range(1, 130 * TASK_ROWS)
    ]
    versions_df = history.document_versions(
        make_dataframe(
            spark, "change_events", [make_event(0, "insert", "0", {"a": 0}), *updates]
        )
    )
    with_partition_id_df = versions_df.withColumns(
        {"document": F.to_json("document"), "task": F.spark_partition_id()}
    )
    actual = collect_tuples(with_partition_id_df, "seq", "document", "task")
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        <= 3 * TASK_ROWS
    )
    expected = [
        (0, '{"a":0}'),
        *((n, f'{{"a":0,"b":{n}}}') for n in range(1, len(updates) + 1)),
    ]
    assert sorted(row[:2] for row in actual) == expected


def test_large_documents_are_replayed_and_indexed_with_fewer_rows_per_task(
    spark, tmp_path
):
    inserts = [
        make_event(n, "insert", str(n), {"a": LONG_TEXT}) for n in range(N_LARGE)
    ]
    job = run_until_caught_up(connectors.FeedToIndexJob, spark, tmp_path, inserts)
    assert max_records_per_task(job) <= TASK_ROWS / 3
    assert max_documents_per_task(job) <= TASK_ROWS / 3
    expected = [(str(n), f'{{"a":"{LONG_TEXT}"}}') for n in range(N_LARGE)]
    assert sorted(collect_tuples(job.result(), "doc_id", "document")) == sorted(
        expected
    )


def test_large_versions_of_one_document_are_folded_across_tasks(spark, capsys):
    replace_events = [
        make_event(n, "replace", "0", {"a": LONG_TEXT, "b": n})
        for n in range(TASK_ROWS)
    ]
    documents_df = state.materialize_state(
        make_dataframe(spark, "change_events", replace_events)
    )
    assert "seq" in get_shuffle_keys(documents_df, capsys)
    assert collect_tuples(documents_df, "doc_id", "document") == [
        ("0", f'{{"a":"{LONG_TEXT}","b":{TASK_ROWS - 1}}}')
    ]


def test_state_diff_uses_one_sort(spark, events, capsys):
    orphan_events = [
        make_event(-2, "update", "orphan", {"b": 0}),
        make_event(-1, "delete", "gone"),
    ]
    noop_updates = [
        make_event(len(events) + n, "update", str(n), {}) for n in range(N_DOCUMENTS)
    ]
    feed = orphan_events + events + noop_updates
    diff_df = state.compute_state_diff(
        make_dataframe(spark, "change_events", feed),
        at_minute(len(events) - 100),
        at_minute(len(feed)),
    )
    diff_df.explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    expected = [(str(n), "changed", "b") for n in range(N_DOCUMENTS - 100, N_DOCUMENTS)]
    assert sorted(
        collect_tuples(diff_df, "doc_id", "status", "changed_fields")
    ) == sorted(expected)
