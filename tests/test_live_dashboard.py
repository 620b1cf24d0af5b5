"""Test edits to panels, rules and saved filters while the dashboard job is running."""

from unittest.mock import patch

import pytest

from changefold.plans import panels as panel_plans
from changefold.plans.errors import DefinitionError
from changefold.queries import dashboards
from changefold.streaming.dashboards import LiveDashboardJob, TimedPanelsJob
from changefold.streaming.job import await_idle
from tests.awkward_tables import write_table
from tests.building import Inbox, at_minute, make_event
from tests.comparing import collect_tuples
from tests.instalments import remove_last_commit


def panel(
    name: str, function: str = "sum", saved_filters: bool = False, **view
) -> dict:
    measures = [{"name": "m", "function": function, "field": "quantity"}]
    return {
        "collection": "sales",
        "saved_filters": saved_filters,
        "view": {"name": name, "measures": measures, **view},
    }


def save_filter(filters_dir, filter_id: int, threshold: str) -> None:
    condition = {
        "coll_name": "sales",
        "field_name": "quantity",
        "comparator": "gt",
        "operand": threshold,
    }
    row = {"condition_id": filter_id, "filter_id": filter_id, **condition}
    write_table([row], "filter_rules", filters_dir / f"{filter_id}.parquet")


def test_edits_take_effect_in_running_query(spark, tmp_path):
    feed = Inbox(tmp_path, "change_events")
    save_filter(tmp_path / "filters", 1, "100")
    job = LiveDashboardJob(
        spark,
        feed.source,
        str(tmp_path / "job"),
        filters_path=str(tmp_path / "filters"),
    )

    def collect_panel_values() -> dict:
        await_idle(queries)
        return dict(collect_tuples(job.result(), "panel", "value"))

    with job.running() as queries:
        job.save(
            panel("total"),
            panel("top", "max"),
            panel("watched", "count", saved_filters=True),
        )
        feed.deliver(
            make_event(1, "insert", "a", {"quantity": 1}),
            make_event(2, "insert", "b", {"quantity": 5}),
        )
        assert collect_panel_values() == {"total": 6, "top": 5, "watched": 0}

        doubling_rules = [{"derive": "quantity", "as": "quantity * 2"}]
        job.save(
            panel(
                "total",
                rules=doubling_rules,
                filter={"field": "quantity", "comparator": "gt", "value": 2},
            )
        )
        assert collect_panel_values() == {"total": 10, "top": 5, "watched": 0}

        save_filter(tmp_path / "filters", 2, "0")
        assert collect_panel_values() == {"total": 10, "top": 5, "watched": 2}

        feed.deliver(make_event(3, "update", "b", {"quantity": 3}))
        assert collect_panel_values() == {"total": 6, "top": 3, "watched": 2}

        job.remove("watched")
        job.save(
            panel("top", rules=[{"derive": "quantity", "as": "1 / (quantity - 3)"}])
        )
        assert collect_panel_values() == {"total": 6}
        errors = dict(collect_tuples(job.status(), "panel", "error"))
        assert (
            errors.keys() == {"total", "top"}
            and errors["total"] is None
            and "DIVIDE_BY_ZERO" in errors["top"]
        )


def test_invalid_panel_is_rejected_on_save(spark, tmp_path):
    job = LiveDashboardJob(
        spark, Inbox(tmp_path, "change_events").source, str(tmp_path / "job")
    )
    non_numeric_panel = panel(
        "p", measures=[{"name": "m", "function": "max", "field": "sale_date"}]
    )
    for invalid_panel in (
        panel("p", dimensions=["colour"]),
        panel("p", saved_filters=True),
        {"view": {}},
        non_numeric_panel,
    ):
        with pytest.raises(DefinitionError):
            job.save(invalid_panel)
    assert not job.edits.exists()


def test_incremental_panel_updates_match_full_recompute(
    spark, awkward, awkward_dir, tmp_path
):
    feed = Inbox(tmp_path, "change_events")
    filters_path = f"{awkward_dir}/filter_rules.parquet"
    job = LiveDashboardJob(
        spark, feed.source, str(tmp_path / "job"), filters_path=filters_path
    )
    panels = [
        dashboards.WATCHED_USERS_PANEL,
        panel("means", "avg", dimensions=["store_location"]),
    ]
    job.save(*panels)
    for batch_index in (0, 1):
        feed.deliver(*awkward["change_events"][batch_index::2])
        job.catch_up()
    remove_last_commit(job)
    incremental_result = collect_tuples(job.catch_up().result().drop("edit_no"))

    job.save(*panels)
    assert (
        collect_tuples(job.catch_up().result().drop("edit_no"))
        == incremental_result
        != []
    )


def test_panels_on_same_collection_normalize_each_batch_once(spark, tmp_path):
    feed = Inbox(tmp_path, "change_events")
    job = LiveDashboardJob(spark, feed.source, str(tmp_path / "job"))
    quantity_filter = {"field": "quantity", "comparator": "gt", "value": 6}
    job.save(
        panel("total"),
        panel("mean", "avg"),
        panel("empty at first", dimensions=["quantity"], filter=quantity_filter),
    )
    feed.deliver(
        make_event(1, "insert", "a", {"quantity": 1}),
        make_event(2, "insert", "b", {"quantity": 5}),
    )
    job.catch_up()

    feed.deliver(make_event(3, "update", "b", {"quantity": 7}))
    with patch.object(
        panel_plans, "normalize_documents", wraps=panel_plans.normalize_documents
    ) as normalize_spy:
        panel_values = dict(collect_tuples(job.catch_up().result(), "panel", "value"))
    assert (
        panel_values == {"total": 8, "mean": 4, "empty at first": 7}
        and normalize_spy.call_count == 1
    )


def test_timed_edit_applies_to_incoming_documents_until_next_edit(spark, tmp_path):
    def make_edit(
        edit_id, panel_id, minute, conditions=None, rules=None, coll_name="sales"
    ) -> dict:
        view = {
            "group_field": "store",
            "measure_field": "price",
            "conditions": conditions,
            "rules": rules,
        }
        return {
            "edit_id": edit_id,
            "panel_id": panel_id,
            "edited_at": at_minute(minute),
            "coll_name": coll_name,
            **view,
        }

    feed = Inbox(tmp_path, "change_events")
    edits = Inbox(tmp_path, "dashboard_edits")
    job = TimedPanelsJob(
        spark, feed.source, str(tmp_path / "job"), edits_path=str(edits.folder)
    )
    edits.deliver(make_edit(1, 1, 0), make_edit(2, 2, 0, [("price", "near", "5")]))
    first_event = make_event(5, "insert", "a", {"price": "4.50", "store": "x"})
    feed.deliver(first_event)
    job.catch_up()

    rules = [
        ("n", "fill", "2"),
        ("price", "times", "n"),
        ("price", "scale", " 0.5 "),
        ("price", "round", "0"),
    ]
    edits.deliver(
        make_edit(3, 1, 10),
        make_edit(4, 1, 10, [("price", "gt", "5")], rules),
        make_edit(5, 1, 20, coll_name=None),
    )
    sales = {
        9: {"price": 1, "store": "x"},
        10: {"price": 7},
        11: {"price": 9, "n": 3},
        12: {"price": 5},
    }
    feed.deliver(
        first_event,
        make_event(20, "insert", "z", {"price": 9}),
        *(make_event(seq, "replace", "a", sales[seq]) for seq in sales),
    )
    assert collect_tuples(job.catch_up().result()) == [
        (1, 1, "x", 2, 5.5),
        (1, 4, None, 2, 20.5),
    ]
