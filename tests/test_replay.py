"""Test change folding and replay against a dict-based reference implementation, using generated events."""

import json
from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changefold.operators import state
from changefold.operators.history import document_versions
from changefold.session import session_setting
from tests.building import at_minute, make_event, make_dataframe
from tests.comparing import collect_tuples

NAMES = st.sampled_from(["a", "A", "a.b", "", "é"])
VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**70), 2**70)
    | st.text('x"\\\né', max_size=3),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(NAMES, inner, max_size=2),
    max_leaves=3,
)
STEPS = st.tuples(
    st.sampled_from(["update"] * 4 + ["insert", "insert", "replace", "delete", "drop"]),
    st.sampled_from(["x", "x", "y", "z", None]),
    st.dictionaries(NAMES, VALUES, max_size=3) | st.none(),
    st.lists(NAMES, max_size=2),
)
FEEDS = st.lists(STEPS, min_size=30, max_size=50).map(
    lambda steps: [make_event(n, *step) for n, step in enumerate(steps)]
)

FAST_SETTINGS = settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)


def replay(events: list[dict]) -> tuple[dict, dict]:
    """Apply events in order and return the final documents by ID and each written version by seq."""
    documents, versions = {}, {}
    for event in events:
        doc_id = event["doc_id"]
        operation = event["operation_type"]
        if doc_id and operation in ("insert", "replace"):
            documents[doc_id] = versions[event["seq"]] = json.loads(
                event["full_document"] or "{}"
            )
        elif operation == "update" and doc_id in documents:
            update = event["update_description"]
            patched = documents[doc_id] | json.loads(update["updated_fields"] or "{}")
            updated_doc = {
                name: value
                for name, value in patched.items()
                if name not in update["removed_fields"]
            }
            documents[doc_id] = versions[event["seq"]] = updated_doc
        elif operation == "delete":
            documents.pop(doc_id, None)
    return documents, versions


def parse_documents(df, key_column: str) -> dict:
    json_rows = collect_tuples(df.select(key_column, F.to_json("document")))
    return {key: json.loads(text) for key, text in json_rows if text is not None}


@FAST_SETTINGS
@given(events=FEEDS, shuffler=st.randoms(use_true_random=True))
def test_fold_changes_ignores_order_duplicates_and_batch_boundaries(
    spark, events, shuffler
):
    shuffled_events = shuffler.sample(events * 2, 2 * len(events))
    first_df, second_df = (
        make_dataframe(spark, "change_events", batch)
        for batch in (shuffled_events[:25], shuffled_events[25:])
    )
    digests_df = state.fold_changes(second_df, earlier=state.fold_changes(first_df))
    assert (
        parse_documents(state.get_current_documents(digests_df), "doc_id")
        == replay(events)[0]
    )


@pytest.mark.usefixtures("any_slicing")
@FAST_SETTINGS
@given(events=FEEDS)
def test_document_versions_rebuilds_every_version(spark, events):
    versions_df = document_versions(
        make_dataframe(spark, "change_events", events + events[::3])
    )
    assert parse_documents(versions_df, "seq") == replay(events)[1]


@pytest.mark.parametrize("batch_rows", ["1", "4"])
def test_document_versions_preserves_state_across_arrow_batches(spark, batch_rows):
    events = [
        make_event(0, "insert", "x", {"kept": [1], "f3": "base", "f5": None}),
        *(
            make_event(n, "update", "x", {f"f{n % 11}": n}, removed=[f"f{n * 3 % 7}"])
            for n in range(1, 30)
        ),
        make_event(30, "delete", "x"),
        make_event(31, "update", "x", {"lost": 1}),
        make_event(32, "insert", "x"),
        make_event(33, "update", "x"),
        make_event(34, "update", "x", {"a": None}),
        make_event(35, "update", "y", {"lost": 1}),
    ]
    with session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows
    ):
        assert (
            parse_documents(
                document_versions(make_dataframe(spark, "change_events", events)), "seq"
            )
            == replay(events)[1]
        )


def test_partial_updates_preserve_large_document(spark):
    events = [make_event(0, "insert", "x", {"text": "x" * 2**20})]
    events += [make_event(n, "update", "x", {"n": n}) for n in range(1, 20)]
    assert (
        parse_documents(
            document_versions(make_dataframe(spark, "change_events", events)), "seq"
        )
        == replay(events)[1]
    )


def test_compact_changes_distinguishes_removed_fields_from_nulls(spark):
    events = [
        make_event(1, "update", "orphan", {"a": 1, "b": 1}, removed=["c"]),
        make_event(2, "update", "orphan", {"c": None}, removed=["b"]),
        make_event(3, "delete", "gone"),
        make_event(4, "update", "gone", {"a": 1}),
    ]
    compacted_df = state.compact_changes(
        make_dataframe(spark, "change_events", events + events)
    )
    patch = F.transform_values("patch", lambda _, value: F.to_json(value))
    assert sorted(
        compacted_df.select("doc_id", "net_operation", "n_events", patch).collect()
    ) == [
        ("gone", "delete", 2, {}),
        ("orphan", "update", 2, {"a": "1", "b": None, "c": "null"}),
    ]


def test_state_diff_ignores_reverted_changes(spark):
    events = [
        make_event(1, "insert", "undone", {"a": 1, "b": {"x": 1, "y": 2}}),
        make_event(2, "insert", "nulled", {"a": 1}),
        make_event(11, "delete", "undone"),
        make_event(12, "insert", "undone", {"b": {"y": 2, "x": 1}, "a": 1.0}),
        make_event(13, "update", "nulled", {"a": "1", "b": None}),
        make_event(14, "insert", "fleeting", {}),
        make_event(15, "delete", "fleeting"),
    ]
    diff_df = state.compute_state_diff(
        make_dataframe(spark, "change_events", events), at_minute(10), at_minute(20)
    )
    assert collect_tuples(diff_df, "doc_id", "status", "changed_fields") == [
        ("nulled", "changed", "a,b")
    ]


def test_get_state_as_of_uses_inclusive_event_time_cutoff(spark):
    events = [
        make_event(1, "insert", "x", {"a": 1}, received_at=at_minute(1000)),
        make_event(
            2,
            "update",
            "x",
            {"b": 2},
            event_time=at_minute(5) + timedelta(microseconds=1),
        ),
        make_event(3, "update", "x", {"c": 3}, event_time=at_minute(5)),
    ]
    assert parse_documents(
        state.get_state_as_of(
            make_dataframe(spark, "change_events", events), at_minute(5)
        ),
        "doc_id",
    ) == {"x": {"a": 1, "c": 3}}
