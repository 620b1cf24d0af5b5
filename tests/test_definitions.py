"""Test the behaviour and validation of declarative filters, rules, views and transform chains."""

import json
from datetime import date

import pytest

from changefold.operators.records import encode_records, parse_envelopes
from changefold.plans.chains import INDEX_BY_ID_STEPS, transform_chain
from changefold.plans.errors import DefinitionError
from changefold.plans.filters import dynamic_filter
from changefold.plans.rules import transform_rules
from changefold.plans.saved_filters import match_saved_filters
from changefold.plans.views import custom_view
from tests.building import at_minute, make_event, make_dataframe
from tests.comparing import collect_tuples

COUNT_METRICS = [{"name": "n", "function": "count"}]


@pytest.fixture(scope="module")
def rows(spark):
    values = [
        (1, "ab", 1, at_minute(-1)),
        (2, "b", 2, at_minute(0)),
        (3, None, None, None),
    ]
    return make_dataframe(
        spark, "id int, name string, size int, time timestamp", values
    )


def make_condition(field: str, comparator: str, value: object = None) -> dict:
    return {"field": field, "comparator": comparator, "value": value}


@pytest.mark.parametrize(
    ("definition", "ids"),
    [
        (make_condition("size", "ne", 1), [2]),
        ({"not": make_condition("size", "lte", 1)}, [2, 3]),
        ({"not": {"not": make_condition("size", "lt", 2)}}, [1]),
        (
            {
                "not": {
                    "or": [
                        make_condition("name", "prefix", "a"),
                        make_condition("name", "in", ["b", None]),
                    ]
                }
            },
            [3],
        ),
        (
            {
                "and": [
                    make_condition("name", "matches", "b$"),
                    make_condition("time", "exists"),
                ]
            },
            [1, 2],
        ),
        ({"and": []}, [1, 2, 3]),
        ({"or": []}, []),
    ],
)
def test_condition_on_null_is_false_and_its_negation_is_true(rows, definition, ids):
    assert collect_tuples(dynamic_filter(rows, definition), "id") == [
        (row_id,) for row_id in ids
    ]


def test_conditional_rule_preserves_existing_values_and_nulls_new_columns_on_unmatched_rows(
    rows,
):
    rules = [
        {
            "derive": "size",
            "as": "size * 10",
            "where": make_condition("name", "eq", "b"),
        },
        {"derive": "large", "as": "true", "where": make_condition("size", "gt", 10)},
        {"cast": "name", "to": "int"},
        {"drop": ["time"]},
    ]
    assert collect_tuples(transform_rules(rows, rules)) == [
        (1, None, 1, None),
        (2, None, 20, True),
        (3, None, None, None),
    ]


def test_custom_view_is_queryable_by_name(spark, rows):
    time_bucket = {"name": "month", "field": "time", "unit": "month"}
    measures = [{"name": "total", "function": "sum", "field": "size"}]
    custom_view(
        rows,
        {
            "name": "monthly",
            "time_bucket": time_bucket,
            "measures": measures,
            "order": ["total"],
            "limit": 2,
        },
    )
    assert collect_tuples(spark.sql("SELECT * FROM monthly")) == [
        (1, None, 0),
        (2, date(2025, 2, 1), 1),
    ]


@pytest.mark.parametrize(
    ("apply", "definition", "message"),
    [
        (dynamic_filter, make_condition("Size", "eq", 1), "unknown field 'Size'"),
        (
            dynamic_filter,
            {"not": make_condition("size", "near", 1)},
            "unknown comparator 'near'",
        ),
        (
            dynamic_filter,
            {"field": "size", "comparator": "eq"},
            "lacks the entry 'value'",
        ),
        (dynamic_filter, {"and": [], "or": []}, "unknown entry 'or'"),
        (
            transform_rules,
            [{"drop": ["size"]}, {"cast": "size", "to": "money"}],
            "rule 2: unknown column 'size'",
        ),
        (transform_rules, [{"derive": "x", "as": "weight + 1"}], "rule 1: .*`weight`"),
        (transform_rules, [{"derive": "x", "as": "1 +"}], "rule 1: .*Syntax error"),
        (transform_rules, [{"rename": "size", "to": "id"}], "already is a column 'id'"),
        (transform_rules, [{"explode": "size"}], "unknown rule"),
        (
            custom_view,
            {"name": "v", "measures": COUNT_METRICS, "dimensions": ["colour"]},
            "unknown dimension 'colour'",
        ),
        (
            custom_view,
            {"name": "v", "measures": COUNT_METRICS, "order": ["-size"]},
            "unknown order column 'size'",
        ),
        (
            custom_view,
            {"name": "v", "measures": [{"name": "m", "function": "sum"}]},
            "unknown field None",
        ),
        (transform_chain, [{"step": "flatten"}], "unknown step 'flatten'"),
        (transform_chain, [{"step": "exclude_fields", "fields": []}], "cannot follow"),
    ],
)
def test_invalid_definitions_raise_descriptive_errors(rows, apply, definition, message):
    with pytest.raises(DefinitionError, match=message):
        apply(rows, definition)


def test_transform_chain_applies_steps_in_order(spark):
    parsed_df = parse_envelopes(
        make_dataframe(
            spark, "change_events", [make_event(1, "insert", "a", {"_id": "a", "n": 1})]
        )
    )
    default_order = INDEX_BY_ID_STEPS
    id_removed_first = [INDEX_BY_ID_STEPS[-1], *INDEX_BY_ID_STEPS[:-1]]
    for chain, expected_key in ((default_order, "a"), (id_removed_first, None)):
        records_df = encode_records(transform_chain(parsed_df, chain))
        assert collect_tuples(records_df, "record_key", "record_value") == [
            (expected_key, '{"n":1}')
        ]


def test_fields_are_added_at_nested_paths(spark):
    events = [
        make_event(1, "insert", "a", {"user": {"id": 1}, "tag": 5}),
        make_event(2, "delete", "a"),
    ]
    step = {
        "step": "add_fields",
        "fields": {"fullDocument.user.seen": [True], "tag.by": "x"},
    }
    records_df = encode_records(
        transform_chain(
            parse_envelopes(make_dataframe(spark, "change_events", events)), [step]
        )
    )
    (_, insert_value), (_, delete_value) = collect_tuples(
        records_df, "seq", "record_value"
    )
    assert (json.loads(insert_value), delete_value) == (
        {"user": {"id": 1, "seen": [True]}, "tag": {"by": "x"}},
        None,
    )


def test_saved_filters_preserve_number_formatting_in_comparisons(spark):
    matching = [("eq", "1.50"), ("ne", "1.5"), ("prefix", "1.50"), ("gt", " 1 ")]
    non_matching = [("eq", "1.5"), ("lt", "1.5"), ("ne", None)]
    conditions = [
        (i, i, "sales", "price", *comparison)
        for i, comparison in enumerate(matching + non_matching)
    ]
    # The second document is deliberately invalid JSON.
    texts = [("sales", '{"price": 1.50}'), ("sales", '{"price": 01}')]
    documents_df = make_dataframe(spark, "coll_name string, text string", texts)
    matches_df = match_saved_filters(
        documents_df, "text", make_dataframe(spark, "filter_rules", conditions)
    )
    assert collect_tuples(matches_df, "filter_id") == [
        (i,) for i in range(len(matching))
    ]
