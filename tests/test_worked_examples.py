"""Small test cases with expected results computed by hand, independently of both the Spark code and the SQL."""

import json
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changefold.operators import (
    alerts,
    maps,
    monitoring,
    sales,
    schemas,
    state,
    transactions,
)
from changefold.operators.collections import typed_positions
from changefold.operators.enrich import enrich_ip_range
from changefold.operators.history import version_history
from changefold.schema import SALES
from tests.building import (
    at_minute,
    make_event,
    make_dataframe,
    make_record,
    make_transaction,
)
from tests.comparing import collect_tuples

MINUTES_PER_DAY = 24 * 60


def test_transaction_with_null_id_is_summed_but_not_counted(spark):
    deliveries = [
        ("t1", 1000),
        ("t2", 3000),
        ("t2", 3000),
        ("t3", 10000),
        ("t4", 10001),
        ("t5", 500),
        ("t5", 2000),
    ]
    deliveries += [(None, 4000), (None, 4000), ("t6", None)]
    records_df = make_dataframe(
        spark,
        "transaction_records",
        [
            make_transaction(offset, *delivery)
            for offset, delivery in enumerate(deliveries)
        ],
    )
    deduplicated_df = transactions.dedup_by_arrival_order(
        transactions.filter_amount(transactions.decode_transactions(records_df))
    )
    assert collect_tuples(transactions.user_totals(deduplicated_df)) == [
        ("u", 29001, 4)
    ]


def test_fold_distinguishes_unchanged_null_and_removed_fields_and_resets_on_reinsert(
    spark,
):
    events = [
        make_event(
            1, "insert", "a", {"price": "10.00", "quantity": 1, "storeLocation": "X"}
        ),
        make_event(3, "update", "a", {"quantity": None}, removed=["storeLocation"]),
        *[make_event(2, "update", "a", {"price": "12.50", "quantity": 4})] * 2,
        make_event(4, "insert", "b", {"isDeleted": False}),
        make_event(5, "update", "b", {"isDeleted": True}),
        make_event(6, "insert", "c", {}),
        make_event(7, "delete", "c"),
        make_event(8, "insert", "d", {"price": "2.00", "quantity": 9}),
        make_event(9, "delete", "d"),
        make_event(10, "insert", "d", {"price": "3.00"}),
        make_event(11, "update", "e", {"price": "7.00"}),
        make_event(12, "drop", None),
    ]
    documents = collect_tuples(
        state.materialize_state(make_dataframe(spark, "change_events", events)),
        "doc_id",
        "document",
    )
    assert {
        doc_id: json.loads(document_json) for doc_id, document_json in documents
    } == {
        "a": {"price": "12.50", "quantity": None},
        "b": {"isDeleted": True},
        "d": {"price": "3.00"},
    }


def test_version_numbers_span_deletes_but_change_alerts_do_not(spark):
    steps = [
        ("insert", 10),
        ("update", 15),
        ("update", 30),
        ("delete", None),
        ("update", 1),
        ("insert", 90),
    ]
    events = [
        make_event(seq, operation, "a", {"quantity": value})
        for seq, (operation, value) in enumerate(steps)
    ]
    changes_df, (quantity_field,) = make_dataframe(
        spark, "change_events", events
    ), SALES.pick("quantity")

    assert collect_tuples(
        version_history(changes_df, [quantity_field]),
        "version",
        "valid_from",
        "valid_to",
        "quantity",
    ) == [
        (1, at_minute(0), at_minute(1), 10),
        (2, at_minute(1), at_minute(2), 15),
        (3, at_minute(2), at_minute(3), 30),
        (4, at_minute(5), None, 90),
    ]
    alerts_df = alerts.alert_significant_change(changes_df, quantity_field)
    assert collect_tuples(
        alerts_df.select(F.col("previous.quantity").alias("old"), "quantity")
    ) == [(1, 90), (15, 30)]


def test_each_coordinate_falls_back_to_lon_lat_array_independently(spark):
    rows = [
        (1, ["10.00", "20.00"], None, None),
        (2, ["10.00", "20.00"], " 40.5", "NaN"),
        (3, ["181"], None, "0"),
    ]
    positions_df = typed_positions(
        make_dataframe(
            spark,
            "id int, lon_lat array<string>, longitude string, latitude string",
            rows,
        )
    )
    assert collect_tuples(positions_df.drop("lon_lat")) == [
        (1, 10, 20, True),
        (2, 40.5, 20, True),
        (3, 181, 0, False),
    ]


@pytest.mark.parametrize("block_bits", [4, 16])
def test_ip_lookup_selects_narrowest_range_and_breaks_ties_by_lowest_id(
    spark, block_bits
):
    ranges = [
        (1, 0, 70_000, "wide"),
        (3, 256, 511, "twin"),
        (2, 256, 511, "narrow"),
        (4, 300, 300, None),
    ]
    addresses_df = make_dataframe(
        spark,
        "ip_address string",
        [("0.0.1.0",), ("0.0.1.44",), ("0.1.0.0",), ("0.2.0.0",)],
    )
    assert collect_tuples(
        enrich_ip_range(
            addresses_df, make_dataframe(spark, "ip_ranges", ranges), block_bits
        )
    ) == [
        ("0.0.1.0", 2, "narrow"),
        ("0.0.1.44", 4, "Unknown Location"),
        ("0.1.0.0", 1, "wide"),
        ("0.2.0.0", None, "Unknown Location"),
    ]


def test_trends_zero_fill_missing_days_through_latest_date_across_stores(spark):
    amounts = [("a", 0, 10), ("a", 1, 30), ("a", 2, 30), ("b", 1, 0), ("b", 4, 1)]
    rows = [
        (store, at_minute(day * MINUTES_PER_DAY), Decimal(amount))
        for store, day, amount in amounts
    ]
    daily_sales_df = make_dataframe(
        spark, "store_location string, sale_date timestamp, amount decimal(38,2)", rows
    )

    alerts_df = alerts.alert_trend(
        daily_sales_df,
        "store_location",
        "sale_date",
        "amount",
        timedelta(days=1),
        n_buckets=2,
    )
    assert collect_tuples(alerts_df) == [
        ("a", at_minute(3 * MINUTES_PER_DAY), 0, 30, "down"),
        ("a", at_minute(4 * MINUTES_PER_DAY), 0, 15, "down"),
        ("b", at_minute(4 * MINUTES_PER_DAY), 1, 0, "up"),
    ]
    trend_lines = collect_tuples(sales.fit_revenue_trend_lines(daily_sales_df))
    assert [line[1:] for line in trend_lines] == [
        pytest.approx((5, 14, -5, -1)),
        pytest.approx((5, 0.2, 0.2, 0.8)),
    ]


def test_hotspot_region_connects_diagonal_cells_across_antimeridian(spark):
    hotspot_points = [(179.5, 10.5), (180, 11.5), (-178.5, 11.5), (0, 0)] * 2
    points_df = make_dataframe(
        spark, "longitude double, latitude double", [*hotspot_points, (50, 50)]
    )
    assert collect_tuples(maps.hotspot_regions(points_df)) == [
        (-180, 11, 2, -180, 11, 3, 6),
        (-179, 11, 2, -180, 11, 3, 6),
        (0, 0, 2, 0, 0, 1, 2),
        (179, 10, 2, -180, 11, 3, 6),
    ]


def test_offset_gaps_are_counted_across_bitmap_word_boundaries(spark):
    offsets = [-1, 0, 61, 62, 63, 64, 126, 188, 190, 2**40]
    records_df = make_dataframe(
        spark,
        "document_records",
        [make_record(0, "é", record_offset=offset) for offset in offsets],
    )
    audit_df = monitoring.audit_topic_offsets(records_df)
    assert collect_tuples(
        audit_df, "first_offset", "last_offset", "n_gaps", "value_bytes"
    ) == [(-1, 2**40, 5, 20)]


def test_infer_schema_merges_types_per_field(spark):
    documents = [
        {"n": 1, "mix": 1, "big": 2**63, "none": None},
        {"n": 1.0, "mix": "1", "none": None},
    ]
    records_df = make_dataframe(
        spark,
        "document_records",
        [make_record(offset, fields) for offset, fields in enumerate(documents)],
    )
    assert collect_tuples(schemas.infer_schema(records_df).drop("topic")) == [
        ("big", "double", 1, True),
        ("mix", "variant", 2, False),
        ("n", "double", 2, False),
        ("none", "null", 2, True),
    ]


def test_describe_mapping_counts_document_once_per_path_and_supports_deep_nesting(
    spark,
):
    nested = 1
    for _ in range(200):
        nested = {"c": nested}
    document = {
        "_id": "x",
        "a.b": 1,
        "a": {"b": 2, "_id": [[], [None, None]]},
        **nested,
    }
    indexed_df = make_dataframe(
        spark, "index_name string, record_value string", [("i", json.dumps(document))]
    )
    assert collect_tuples(
        schemas.describe_mapping(indexed_df)
        .filter("field_type <> 'object'")
        .drop("index_name")
    ) == [
        ("a._id", "array", 1),
        ("a._id[]", "array", 1),
        ("a._id[][]", "null", 1),
        ("a.b", "number", 1),
        (".".join("c" * 200), "number", 1),
    ]
