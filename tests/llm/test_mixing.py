"""Test source mixing against a reference water-filling allocation that uses exact fractions."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from changefold.llm import queries
from changefold.llm.mixing import mix_plan, repeat_documents
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text


def compute_expected_allocation(
    sizes: dict, weights: dict, budget: Fraction, max_epochs: int
) -> dict:
    capped = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_production_mix(rows: list[dict]) -> None:
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_allocation(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
        Fraction(3, 2),
        2,
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        copy_counts = {row["copies"] for row in source_rows}
        assert max(copy_counts) <= min(2, min(copy_counts) + 1)


def test_mixing_handles_skew_unusual_source_names_and_edge_case_rows(spark):
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["B", "a", "é", "\U0001f600", "\uffee", "", None]
    rows = [
        (doc_id, random_text(rng, rng.randrange(60)), rng.choice(sources))
        for doc_id in range(600)
    ]
    docs = documents(
        spark,
        {},
        [
            *rows,
            (700, None, "wordless"),
            (701, "a\u00a0b\x0bc " * 3000, "hot"),
            *EDGE_CASE_ROWS,
        ],
    )
    plan = mix_plan(docs, **queries.MIX_CONFIG)
    assert_production_mix(collect_dicts(plan))
    assert plan.count() == 607
    assert collect_tuples(plan.filter("doc_id IN (-5, -3, 701)"), "size") == [
        (0,),
        (0,),
        (6000,),
    ]
    assert collect_tuples(
        mix_plan(docs.coalesce(1), **queries.MIX_CONFIG)
    ) == collect_tuples(plan)

    mixed_df = repeat_documents(docs, plan)
    assert mixed_df.columns == docs.columns
    assert Counter(
        doc_id for (doc_id,) in collect_tuples(mixed_df, "doc_id")
    ) == Counter(dict(collect_tuples(plan, "doc_id", "copies")))


def test_excess_budget_caps_weighted_sources_at_max_epochs(spark):
    docs = documents(
        spark, {}, [(1, "a b", "x"), (2, "c", None), (3, "d e f g", "unnamed")]
    )
    plan = mix_plan(docs, {"x": 1, None: 9}, budget=10, max_epochs=3)
    assert collect_tuples(plan, "doc_id", "target", "taken") == [
        (1, 6.0, 6),
        (2, 3.0, 3),
        (3, 0.0, 0),
    ]


def test_empty_input_returns_empty_plan(spark):
    assert mix_plan(documents(spark, {}), **queries.MIX_CONFIG).isEmpty()


def test_source_mix_query_on_sample_corpus(spark, sample_dir):
    assert_production_mix(collect_dicts(queries.source_mix(spark, sample_dir)))
