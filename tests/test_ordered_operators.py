"""Test operators on ordered rows against brute-force references, with and without key slicing."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from changefold.operators.quantiles import compute_exact_percentiles
from changefold.operators.temporal import as_of_join, throttle, add_trailing_aggregates
from changefold.operators.timeline import WindowFrame, RunningAggregate, Timeline
from tests.building import at_minute, make_dataframe
from tests.comparing import sort_nulls_first, collect_tuples

pytestmark = pytest.mark.usefixtures("any_slicing")

SCHEMA = "id int, key string, time timestamp, value int"


def random_rows(seed: int, n: int = 300, minutes: int = 60) -> list[tuple]:
    choice = random.Random(seed).choice
    keys = ["hot"] * 5 + [None, None, "a", "b"]
    return [
        (
            row_id,
            choice(keys),
            at_minute(choice(range(-minutes, minutes))),
            choice([None, *range(5)]),
        )
        for row_id in range(n)
    ]


def test_running_aggregates(spark):
    rows = random_rows(1)
    df = make_dataframe(spark, SCHEMA, rows)
    value = F.col("value")
    result = Timeline.of(df, ["key"], ["time", "id"]).scan(
        df,
        previous=RunningAggregate("nearest", value, WindowFrame.BEFORE),
        following=RunningAggregate("nearest", value, WindowFrame.AFTER),
        total=RunningAggregate("sum", value),
        least_to_come=RunningAggregate("min", value, WindowFrame.AFTER),
    )

    def expected_row(row):
        partition_rows = sorted(
            (time, row_id, value)
            for row_id, key, time, value in rows
            if key == row[1] and value is not None
        )
        before = [
            value
            for time, row_id, value in partition_rows
            if (time, row_id) < (row[2], row[0])
        ]
        after = [
            value
            for time, row_id, value in partition_rows
            if (time, row_id) > (row[2], row[0])
        ]
        running_values = before + ([] if row[3] is None else [row[3]])
        return (
            row[0],
            [None, *before][-1],
            [*after, None][0],
            sum(running_values) if running_values else None,
            min(after, default=None),
        )

    assert collect_tuples(
        result, "id", "previous", "following", "total", "least_to_come"
    ) == [expected_row(row) for row in rows]


def test_as_of_join(spark):
    left_rows = [*random_rows(2), (300, "hot", None, 0)]
    right_rows = [*random_rows(3), (300, "hot", None, 0)]
    joined = as_of_join(
        make_dataframe(spark, SCHEMA, left_rows),
        make_dataframe(spark, SCHEMA, right_rows),
        "key",
        "time",
        "time",
        "id",
    )

    def find_latest_match_id(key, time):
        candidates = [
            (right_time, row_id)
            for row_id, right_key, right_time, _ in right_rows
            if key and right_key == key and right_time
        ]
        return max(
            (candidate for candidate in candidates if time and candidate[0] <= time),
            default=(None, None),
        )[1]

    assert collect_tuples(joined.select("id", F.col("reading.id").alias("found"))) == [
        (row_id, find_latest_match_id(key, time)) for row_id, key, time, _ in left_rows
    ]


def test_trailing_aggregates(spark):
    rows = random_rows(4)
    events = random_rows(5)
    window_duration = timedelta(minutes=7)
    time = F.col("time")
    aggregates = {"n": ("sum", F.lit(1)), "top": ("max", F.col("value"))}
    df = make_dataframe(spark, SCHEMA, rows)
    events_df = make_dataframe(spark, SCHEMA, events)
    result = add_trailing_aggregates(
        df, events_df, ["key"], time, time, window_duration, aggregates
    )

    def expected_row(row_id, key, window_end, _):
        values = [
            value
            for _, event_key, time, value in events
            if key
            and event_key == key
            and window_end - window_duration < time <= window_end
        ]
        return (
            row_id,
            len(values) or None,
            max((value for value in values if value is not None), default=None),
        )

    assert collect_tuples(result, "id", "n", "top") == [
        expected_row(*row) for row in rows
    ]


def test_throttle_handles_long_event_chains(spark):
    events = sort_nulls_first(
        {(key, time) for _, key, time, _ in random_rows(6, n=500, minutes=150)}
    )
    cooldown = timedelta(minutes=6)
    expected = []
    for key, time in events:
        if expected and expected[-1][0] == key and time - expected[-1][1] < cooldown:
            expected[-1] = (key, expected[-1][1], expected[-1][2] + 2)
        else:
            expected.append((key, time, 2))

    df = make_dataframe(
        spark,
        "key string, time timestamp, weight bigint",
        [(*event, 2) for event in events],
    )
    assert collect_tuples(throttle(df, "key", "time", "weight", cooldown)) == expected


def test_exact_percentiles(spark):
    rows = [(key, row_id % 37) for row_id, key, _, _ in random_rows(7)] + [
        ("single", 5)
    ]
    df = make_dataframe(spark, "key string, value int", rows)
    result = compute_exact_percentiles(
        df, Timeline.of(df, ["key"], ["value"]), {"p25": 25, "p50": 50, "p99": 99}
    )

    def expected_row(key):
        values = sorted(value for row_key, value in rows if row_key == key)
        return (
            key,
            len(values),
            *(
                values[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in (25, 50, 99)
            ),
        )

    assert collect_tuples(result) == sort_nulls_first(
        map(expected_row, {key for key, _ in rows})
    )
