"""Test graph algorithms on worst cases for naive implementations: long chains and high-degree nodes."""

import random
from itertools import pairwise

import pytest

from changefold.operators import graph
from tests.building import make_dataframe
from tests.comparing import collect_tuples


def test_connected_components_converges_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    materialize_calls = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: materialize_calls.append(df) or original_materialize(df),
    )
    chain = random.Random(1).sample(range(1000), 1000)
    star = [(2000, leaf) for leaf in range(1500, 2500)]

    labels = graph.connected_components(
        make_dataframe(spark, "one int, other int", [*pairwise(chain), *star])
    )

    assert collect_tuples(labels) == [(node, 0) for node in range(1, 1000)] + [
        (node, 1500) for node in range(1501, 2500)
    ]
    assert len(materialize_calls) <= 14


@pytest.mark.parametrize("length", [3000, 70])
def test_nearest_sources_has_no_depth_limit_and_breaks_ties_by_smallest_source(
    spark, length
):
    path = [(node + offset, node) for node in range(length) for offset in (0, 1)]
    branch = [(-1, length - 20)]
    unreachable = [(-2, -2), (-3, -2), (-2, -3), (-3, -3)]
    memberships = make_dataframe(
        spark, "node int, hub int", path + branch + unreachable
    )

    result = graph.nearest_sources(
        memberships, make_dataframe(spark, "node int", [(length,), (0,)])
    )

    expected_path_rows = [
        (node, min(node, length - node), 0 if node <= length // 2 else length)
        for node in range(length + 1)
    ]
    assert collect_tuples(result, "node", "hops", "source") == [
        (-1, 20, length),
        *expected_path_rows,
    ]
