"""End-to-end tests of query edge cases, using small inputs and hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from changefold.queries import (
    alerts,
    changes,
    collections,
    dashboards,
    indices,
    monitoring,
    state,
    transactions,
)
from tests.awkward_tables import write_tables
from tests.building import at_minute, make_event, make_record, make_transaction
from tests.comparing import collect_tuples

MINUTES_PER_DAY = 24 * 60
NAN = float("nan")


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the given tables (others are empty) and collect the requested columns, or all by default."""
    return lambda query, *columns, **tables: collect_tuples(
        query(spark, write_tables(tables, tmp_path)), *columns
    )


def make_document(
    doc_id: str, user_id: int | None = 1, is_deleted: bool | None = False, **columns
) -> dict:
    return {"doc_id": doc_id, "user_id": user_id, "is_deleted": is_deleted, **columns}


def test_index_catalog_aggregates_topics_case_insensitively(answer):
    values = [
        ({"_id": "a"}, "Shop"),
        ({"_id": "a"}, "shop"),
        ({"_id": "A"}, "shop"),
        ({"_id": 1}, "shop"),
        (None, "x"),
    ]
    records = [make_record(offset, *value) for offset, value in enumerate(values)]
    assert answer(indices.index_catalog, document_records=records) == [
        ("shop", 2, 1, 1, at_minute(2)),
        ("x", 0, 0, 1, None),
    ]


def test_recurring_schema_reuses_its_version(answer):
    values = [{"b": 1, "B": [1]}, {"b": "1", "B": []}, {"B": [{}], "b": 2.5}, {}]
    records = [make_record(offset, value) for offset, value in enumerate(values)]
    assert answer(
        indices.schema_versions,
        "version",
        "signature",
        "n_records",
        document_records=records,
    ) == [
        (1, "B:array,b:number", 2),
        (2, "B:array,b:string", 1),
        (3, "", 1),
    ]


def test_first_non_null_value_sets_field_mapping_even_in_conflicting_record(answer):
    values = [{"a": 1, "b": None}, {"a": "1", "b": True}, {"a": None, "b": 0}]
    records = [make_record(offset, value) for offset, value in enumerate(values)]
    columns = ("record_offset", "field_name", "mapped_type", "found_type")
    assert answer(indices.mapping_conflicts, *columns, document_records=records) == [
        (1, "a", "number", "string"),
        (2, "b", "boolean", "number"),
    ]


def test_index_reconciliation_compares_parsed_values_with_null_safe_equality(answer):
    source = [
        make_document("same", price=" 1.005 ", quantity=2),
        make_document("flag", is_deleted=None),
        make_document("lost"),
        make_document("n", price="?"),
    ]
    values = [
        {"_id": "same", "price": 9},
        {"_id": "same", "price": 1.01, "quantity": "2"},
        {"_id": "flag"},
    ]
    values += [{"_id": "n", "price": "$1"}, {"_id": "extra"}]
    records = [
        make_record(offset, value | {"isDeleted": False})
        for offset, value in enumerate(values)
    ]
    assert answer(
        indices.index_source_reconcile,
        "doc_id",
        "status",
        sale_docs=source,
        document_records=records,
    ) == [
        ("extra", "left_over"),
        ("flag", "stale"),
        ("lost", "missing"),
    ]


def test_change_feed_audit_counts_distinct_events_in_overlapping_categories(answer):
    events = [
        *[make_event(1, "update", "a", {})] * 2,
        make_event(2, "insert", "a", None, received_at=at_minute(4)),
        make_event(3, "insert", "a", {}),
        make_event(4, "delete", "a"),
        make_event(5, "delete", "a", received_at=at_minute(4)),
        make_event(6, "insert", None, {}),
    ]
    assert answer(monitoring.change_feed_audit, change_events=events) == [
        ("mass", "sales", 6, 1, 1, 1, 1, 2, 1)
    ]


def test_set_to_null_and_removal_of_same_field_are_reported_separately(answer):
    events = [
        *[make_event(1, "update", "a", {"x": None, "y": "2"}, removed=["x", "x", None])]
        * 2,
        make_event(2, "update", "a"),
    ]
    columns = (
        "change_kind",
        "field_name",
        "value_type",
        "value_text",
        "value_number",
        "value_json",
    )
    assert answer(changes.change_update_fields, *columns, change_events=events) == [
        ("removed", "x", None, None, None, None),
        ("set", "x", "null", None, None, "null"),
        ("set", "y", "string", "2", None, '"2"'),
    ]


def test_daily_counts_replay_events_in_seq_order_as_of_each_day(answer):
    events = [
        make_event(
            1,
            "insert",
            "a",
            {"isDeleted": False},
            event_time=at_minute(MINUTES_PER_DAY),
        ),
        make_event(2, "update", "a", {"isDeleted": True}),
        make_event(3, "insert", "b", {"isDeleted": "false"}),
        make_event(4, "delete", "b", event_time=at_minute(3 * MINUTES_PER_DAY)),
    ]
    columns = ("event_date", "n_documents", "n_live", "n_soft_deleted")
    assert answer(state.document_counts_over_time, *columns, change_events=events) == [
        (date(2025, 3, 1), 1, 0, 0),
        (date(2025, 3, 2), 2, 0, 1),
        (date(2025, 3, 4), 1, 0, 1),
    ]


def test_multiple_profiles_and_positions_do_not_fan_out_sales(answer):
    users = [
        make_document("a", doc_time=at_minute(1), score=1.0),
        make_document("b", doc_time=at_minute(1), score=2.0),
        make_document("c"),
        make_document("d", 2, None),
    ]
    positions = [
        make_document("a", doc_time=at_minute(1), country="Old"),
        make_document("b", doc_time=at_minute(2)),
    ]
    sales = [
        make_document("a", price="2.50", quantity=2),
        make_document("b", price="n/a", quantity=1),
        make_document("c", 1, True, price="9"),
    ]
    assert answer(
        dashboards.multi_collection_summary,
        user_docs=users,
        geo_docs=positions,
        sale_docs=sales,
    ) == [(1, "b", 2.0, None, None, 2, Decimal("5.00"))]


def test_references_to_profile_with_null_deleted_flag_are_orphaned(answer):
    users = [make_document("a", 1, None), make_document("b", 3)]
    positions = [
        make_document("a", 2, doc_time=at_minute(1)),
        make_document("b", 4, True),
    ]
    sales = [
        make_document("a", 1),
        make_document("b", 2, True, doc_time=at_minute(9)),
        make_document("c", 3),
        make_document("d", None),
    ]
    assert answer(
        dashboards.orphan_user_references,
        user_docs=users,
        geo_docs=positions,
        sale_docs=sales,
    ) == [
        (1, "not_live", 1, 0, None),
        (2, "missing", 0, 1, at_minute(1)),
    ]


def test_score_distribution_drops_users_with_invalid_latest_score_and_puts_100_in_bucket_90(
    answer,
):
    users = [
        make_document("a", 1, score=50.0, age=20),
        make_document("b", 1, score=NAN, age=20),
        make_document("c", 2, score=100.0, age=29),
    ]
    users += [
        make_document("d", 3, score=9.9, age=20),
        make_document("e", 4, score=0.0),
        make_document("f", 5, score=1.0, age=-1),
    ]
    assert answer(dashboards.score_distribution, user_docs=users) == [
        (None, 0, 1, 1.0),
        (-10, 0, 1, 1.0),
        (20, 0, 1, 0.5),
        (20, 90, 1, 0.5),
    ]


def test_null_store_group_is_distinct_from_grand_total(answer):
    sales = [
        make_document("a", price="1.00", quantity=2),
        make_document("b", price="3.00", quantity=1, store_location="X"),
        make_document("c", None),
    ]
    columns = (
        "by_day",
        "by_payment",
        "by_store",
        "store_location",
        "n_sales",
        "n_buyers",
        "revenue",
    )
    totals = answer(dashboards.sales_dashboard_totals, *columns, sale_docs=sales)
    assert len(totals) == 12
    assert [row[2:] for row in totals[:3]] == [
        (False, None, 3, 1, 5),
        (True, None, 2, 1, 2),
        (True, "X", 1, 1, 3),
    ]


def test_grid_cells_round_down_and_coordinates_fall_back_independently(answer):
    positions = [
        make_document("a", longitude=" -0.5", latitude="NaN", lon_lat=["7", "90"]),
        make_document("b", lon_lat=["180", "0"]),
    ]
    positions += [make_document("c", longitude="181", lon_lat=["0", "0"])]
    assert answer(
        dashboards.geo_grid_density,
        "cell_degrees",
        "cell_x",
        "cell_y",
        geo_docs=positions,
    ) == [
        (1, -1, 90),
        (1, 180, 0),
        (10, -1, 9),
        (10, 18, 0),
    ]


def test_location_jump_requires_distance_and_speed_thresholds_and_handles_antimeridian(
    answer,
):
    waypoints = {
        "a": (0, "179"),
        "b": (0, "-179"),
        "c": (0, "-174"),
        "d": (67, "-164"),
        "e": (133, "-154"),
    }
    positions = [
        make_document(doc_id, doc_time=at_minute(minute), lon_lat=[longitude, "0"])
        for doc_id, (minute, longitude) in waypoints.items()
    ]
    assert answer(alerts.alert_location_jump, geo_docs=positions) == [
        ("c", 1, "b", pytest.approx(555.97, abs=0.01), 0),
        ("e", 1, "d", pytest.approx(1111.95, abs=0.01), 3960),
    ]


def test_range_checks_are_inclusive_and_apply_after_rounding(answer):
    users = [
        make_document("u", None, True, score=NAN, age=70, account_balance="99.995")
    ]
    sales = [make_document("s", price="1000.005", quantity=10)]
    positions = [make_document("g", longitude="x", lon_lat=["-180"])]
    assert answer(
        collections.validate_documents,
        user_docs=users,
        sale_docs=sales,
        geo_docs=positions,
    ) == [
        ("dummyuser", "u", "score", "no_value"),
        ("dummyuser", "u", "user_id", "no_value"),
        ("geolocation", "g", "latitude", "no_value"),
        ("sales", "s", "price", "out_of_range"),
    ]


def test_dedup_keeps_entire_first_record_and_treats_nans_as_equal(answer):
    duplicates = [
        ("2", "t", "u", 1.0),
        ("1", "t", None, 1.0),
        ("3", None, "u", NAN),
        ("4", None, "u", NAN),
    ]
    documents = [
        dict(zip(("doc_id", "transaction_id", "user_id", "transaction_amount"), row))
        for row in duplicates
    ]
    columns = ("transaction_id", "doc_id", "user_id", "n_copies", "has_conflict")
    assert answer(
        transactions.dedup_transactions, *columns, transaction_docs=documents
    ) == [
        (None, "3", "u", 2, False),
        ("t", "1", None, 2, True),
    ]


def test_balance_is_attributed_to_user_in_latest_full_document(answer):
    operations = [
        ("insert", {"userId": 7, "accountBalance": "1.00"}),
        ("update", {"userId": 8, "accountBalance": 2}),
        ("update", {"accountBalance": "n/a"}),
        ("replace", {"userId": "8", "accountBalance": "4.00"}),
    ]
    events = [
        make_event(seq, operation_type, "a", body, coll_name="dummyuser")
        for seq, (operation_type, body) in enumerate(operations, 1)
    ]
    lookups = [("7", 0.5), ("7", 9), ("8", 3), ("8", 4)]
    records = [
        make_transaction(offset, f"t{offset}", 2000, minute, user)
        for offset, (user, minute) in enumerate(lookups)
    ]
    tables = {"change_events": events, "transaction_records": records}
    assert answer(
        transactions.transactions_with_balance,
        "transaction_id",
        "balance",
        "balance_seq",
        **tables,
    ) == [
        ("t0", None, None),
        ("t1", 2, 2),
        ("t2", None, None),
        ("t3", 4, 4),
    ]
