"""Reading numbers, times, addresses and JSON. The corrupted texts here are made up for the tests."""

import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changefold.functions import documents
from changefold.functions.numbers import (
    deviates_from,
    read_integer,
    read_money,
    read_number,
)
from changefold.functions.places import distance_km, ipv4_number
from changefold.functions.times import format_iso_timestamp, read_instant, utc_date
from tests.building import make_dataframe
from tests.comparing import collect_dicts


def outcomes(spark, parser, texts) -> dict:
    df = make_dataframe(spark, "text string", [(text,) for text in texts]).withColumn(
        "value", parser(F.col("text"))
    )
    return {row["text"]: row["value"] for row in collect_dicts(df)}


def parse_json_value(text):
    return documents.parse_document(F.concat(F.lit('{"v":'), text, F.lit("}")))["v"]


def test_read_money_trims_whitespace_and_rounds_half_away_from_zero(spark):
    valid_inputs = {
        " 12.5 ": "12.50",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "1e2": "100",
        "9999999999.994": "9999999999.99",
    }
    invalid_inputs = [
        "",
        "n/a",
        "NaN",
        "1,234.50",
        "$9.00",
        "9999999999.995",
        "１２",
        None,
    ]
    expected = {
        text: Decimal(value) for text, value in valid_inputs.items()
    } | dict.fromkeys(invalid_inputs)
    assert outcomes(spark, read_money, expected) == expected


def test_read_number_accepts_only_finite_decimal_values(spark):
    expected = {" -1.5\t": -1.5, ".5": 0.5, "+3.": 3.0} | dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1d", "0x1p3", ""]
    )
    assert outcomes(spark, read_number, expected) == expected


def test_read_integer_accepts_only_integral_values_in_long_range(spark):
    expected = {
        " -7 ": -7,
        "2.00": 2,
        "1e3": 1000,
        str(2**63 - 1): 2**63 - 1,
    } | dict.fromkeys(["2.5", str(2**63), "x"])
    assert outcomes(spark, read_integer, expected) == expected


def test_read_instant_defaults_to_utc_and_requires_full_timestamp(spark):
    noon = datetime(2025, 3, 1, 12, tzinfo=UTC)
    expected = dict.fromkeys(
        [
            "2025-03-01T12:00:00",
            "2025-03-01T12:00:00.000Z",
            "2025-03-01T17:30:00+05:30",
        ],
        noon,
    )
    expected |= dict.fromkeys(
        ["2025-03-01", "2025", "now", "2025-02-30T00:00:00Z", "2025-03-01T12:00:00Z\n"]
    )
    assert outcomes(spark, read_instant, expected) == expected


def test_iso_timestamps_and_dates_use_utc_and_round_down(spark):
    texts = ["1969-12-31T23:59:59.9999Z", "2025-09-28T03:00:00.1209+13:00"]
    assert list(
        outcomes(
            spark, lambda text: format_iso_timestamp(read_instant(text)), texts
        ).values()
    ) == [
        "1969-12-31T23:59:59.999Z",
        "2025-09-27T14:00:00.120Z",
    ]
    dates = outcomes(spark, lambda text: utc_date(read_instant(text)), texts)
    assert list(dates.values()) == [date(1969, 12, 31), date(2025, 9, 27)]


def test_ipv4_number_requires_exactly_four_decimal_octets(spark):
    expected = {"0.0.0.0": 0, "010.0.1.002": 167772418, "255.255.255.255": 2**32 - 1}
    expected |= dict.fromkeys(
        [
            "1.2.3.256",
            "1.2.3",
            "1.2.3.4.5",
            " 1.2.3.4",
            "1.2.3.4\n",
            "1.2.3.0004",
            "::1",
            None,
        ]
    )
    assert outcomes(spark, ipv4_number, expected) == expected


def test_distance_across_antimeridian_and_between_antipodes(spark):
    point_type = "struct<longitude: double, latitude: double>"
    pairs = make_dataframe(
        spark,
        f"a {point_type}, b {point_type}",
        [((179.5, 0), (-179.5, 0)), ((10, 33.3), (-170, -33.3))],
    )
    distances = [
        row[0] for row in pairs.select(distance_km(F.col("a"), F.col("b"))).collect()
    ]
    assert distances == pytest.approx([111.195, 20015.087], abs=0.001)


def test_deviation_threshold_is_exclusive(spark):
    expected = {"0.39": False, "0.40": True, "0.21": False, "0.20": True}
    baseline = F.lit(Decimal("0.30"))
    assert (
        outcomes(
            spark, lambda text: deviates_from(read_money(text), baseline, 0.3), expected
        )
        == expected
    )


def test_document_must_be_single_well_formed_json_object(spark):
    valid_inputs = [
        "{}",
        ' {"a": 1}\n',
        '{"a": 1, "a": 2}',
        '{"a": {"b": 1, "b": 2}}',
        json.dumps({"a": "x" * 200_000}),
    ]
    malformed_inputs = [
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1},2',
        '{"a": 1}]',
        '{"a": 1},0]',
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    expected = dict.fromkeys(valid_inputs, True) | dict.fromkeys(
        [*malformed_inputs, "[]", "null", '"{}"', "", None], False
    )

    assert (
        outcomes(
            spark, lambda text: documents.parse_document(text).isNotNull(), expected
        )
        == expected
    )
    for selected_fields in (None, ["a"]):
        df = make_dataframe(spark, "text string", [(text,) for text in expected])
        valid_df = documents.filter_json_objects(
            df, F.col("text"), selected_fields
        ).select("text")
        assert [row.text for row in valid_df.collect()] == valid_inputs


@pytest.mark.parametrize(
    ("read", "readable"),
    [
        (documents.as_text, {'"7"': "7", '"true"': "true", '" 2.50"': " 2.50"}),
        (
            documents.as_identifier,
            {
                '"7"': "7",
                '"true"': "true",
                '" 2.50"': " 2.50",
                "7": "7",
                str(2**70): str(2**70),
            },
        ),
        (documents.as_number, {"7": 7.0, "2.5": 2.5, str(2**70): 2.0**70}),
        (
            documents.as_double,
            {"7": 7.0, '"7"': 7.0, "2.5": 2.5, '" 2.50"': 2.5, str(2**70): 2.0**70},
        ),
        (documents.as_long, {"7": 7, '"7"': 7}),
        (
            documents.as_money,
            {"7": 7, '"7"': 7, "2.5": Decimal("2.5"), '" 2.50"': Decimal("2.5")},
        ),
        (documents.as_boolean, {"true": True}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_incompatible_values_cast_to_null(spark, read, readable):
    values = [
        "7",
        '"7"',
        "2.5",
        '" 2.50"',
        str(2**70),
        "true",
        '"true"',
        "null",
        "[7]",
        "{}",
    ]
    assert (
        outcomes(spark, lambda text: read(parse_json_value(text)), values)
        == dict.fromkeys(values) | readable
    )


def test_json_equals_compares_by_value(spark):
    equal_pairs = [
        ("1", "1.0"),
        ("100", "1e2"),
        ('{"a":[1e10],"b":2}', '{"b":2.0,"a":[10000000000]}'),
        ('"é"', '"\\u00e9"'),
    ]
    unequal_pairs = [
        ("1", '"1"'),
        ('"1.0"', '"1"'),
        ("[1]", "[1,1]"),
        ("null", None),
        (str(2**53), str(2**53 + 1)),
    ]
    pairs = make_dataframe(spark, "a string, b string", equal_pairs + unequal_pairs)
    result = pairs.select(
        documents.json_equals(
            parse_json_value(F.col("a")), parse_json_value(F.col("b"))
        )
    ).collect()
    assert [row[0] for row in result] == [True] * len(equal_pairs) + [False] * len(
        unequal_pairs
    )


def test_quote_numbers_preserves_number_formatting_and_existing_strings(spark):
    text = (
        '{"a1": 1.50, "b": ["\\" 2", -3E+2, true], "long": '
        + json.dumps('1"' * 50_000)
        + "}"
    )
    (quoted,) = outcomes(spark, documents.quote_numbers, [text]).values()
    assert json.loads(quoted) == json.loads(text, parse_float=str)


def test_parsers_handle_extreme_exponents_and_fuzzed_input_without_raising(spark):
    extremes = [
        "1e-999999999",
        "-1e999999999",
        "0e999999999",
        "1e-99999999999999999999",
        "5e-30",
    ]
    assert list(outcomes(spark, read_money, extremes).values()) == [0, None, 0, 0, 0]
    assert list(outcomes(spark, read_integer, extremes).values()) == [
        None,
        None,
        0,
        None,
        None,
    ]

    rng = random.Random(1)
    tokens = [
        *"+-.eE0159 T:Z",
        "e-",
        "e9999",
        "9" * 9,
        "0" * 45,
        "2147483648",
        "2025-03-01",
        "23:59:59",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(1, 7))) for _ in range(30_000)]
    for parser in (read_money, read_integer, read_number, read_instant, ipv4_number):
        assert outcomes(spark, parser, texts).keys() == set(texts)
