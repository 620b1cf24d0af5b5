"""Tests comparing index-based benchmark contamination search with a brute-force scan."""

import random
import re

import pytest

from changefold.llm import queries, queries_sql
from changefold.llm.decontamination import (
    benchmark_windows,
    contamination,
    measure_contamination,
)
from changefold.llm.postings import build_index, find_phrases
from tests.building import make_dataframe
from tests.comparing import assert_same_table, run_sql, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def split(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def find_match_end(words: list, start: int, phrase: list, slop: int) -> int | None:
    """Return the exclusive end position of the shortest match beginning at ``start``, or None if there is none."""
    n_matched = 0
    for position, word in enumerate(words[start : start + len(phrase) + slop], start):
        n_matched += word == phrase[n_matched]
        if n_matched == len(phrase):
            return position + 1
    return None


def brute_force_contamination(
    texts: dict[int, str], items: list[tuple], window: int, slop: int
) -> list[tuple]:
    phrases_by_first_term = {}
    for item_id, text in items:
        terms = split(text)
        for offset in range(max(len(terms) - window + 1, bool(terms))):
            item_key = "" if item_id is None else str(item_id)
            phrases_by_first_term.setdefault(terms[offset], []).append(
                (item_key, terms[offset : offset + window])
            )
    report = []
    for doc_id, text in sorted(texts.items()):
        words = split(text)
        matched_positions = set()
        matched_items = set()
        for start, word in enumerate(words):
            for item_key, phrase in phrases_by_first_term.get(word, ()):
                if end := find_match_end(words, start, phrase, slop):
                    matched_positions.update(range(start, end))
                    matched_items.add(item_key)
        report.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_items),
                bool(matched_positions),
            )
        )
    return report


def test_finds_exact_matches_of_injected_passages(spark):
    rng = random.Random(1)
    long_passage = random_text(rng, 30)
    short_passage = random_text(rng, 12)
    prefix = short_passage.split()[:6]
    suffix = short_passage.split()[6:]
    items = [
        (10, long_passage),
        (9, long_passage),
        (9, short_passage),
        (3, "Éa, Short!"),
        (None, "nameless"),
        (4, None),
        (5, "?!"),
    ]
    texts = {
        1: f"{random_text(rng, 50)} {long_passage} {random_text(rng, 50)}",
        2: ", ".join(long_passage.replace("w", "W").split()[5:15]),
        3: " ".join(long_passage.split()[5:14]),
        4: " ".join(prefix),
        5: " ".join(suffix),
        6: "éa short Éa_SHORT nameless",
        7: f"{random_text(rng, 100_000)} {short_passage} {short_passage}",
    }
    report = collect_tuples(
        contamination(
            documents(spark, texts, EDGE_CASE_ROWS),
            with_conflicting_columns(
                make_dataframe(spark, BENCHMARK_SCHEMA, items * 2)
            ),
        )
    )
    assert report == brute_force_contamination(texts | EDGE_CASE_TEXTS, items, 10, 0)
    assert [(row[0], row[2], row[3]) for row in report if row[4]] == [
        (1, 30, ["10", "9"]),
        (2, 10, ["10", "9"]),
        (6, 3, ["", "3"]),
        (7, 24, ["9"]),
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_matches_brute_force_with_small_vocabulary_and_many_segments(spark, slop):
    rng = random.Random(2)
    texts = {doc_id: random_text(rng, rng.randrange(40), 5) for doc_id in range(120)}
    items = [
        (item_id, random_text(rng, rng.randrange(3, 9), 6)) for item_id in range(12)
    ]
    index = build_index(documents(spark, texts), segment_bytes=400)
    report_df = measure_contamination(
        index, make_dataframe(spark, BENCHMARK_SCHEMA, items), 5, slop
    )
    assert collect_tuples(report_df) == brute_force_contamination(texts, items, 5, slop)


def test_phrase_matches_include_span_and_exact_flag(spark):
    index = build_index(
        documents(spark, {1: "x a b c x a y b c", 2: "a y y b c", 3: "c b a"})
    )
    windows = benchmark_windows(
        make_dataframe(spark, BENCHMARK_SCHEMA, [(7, "a b c")]), 10
    )
    assert collect_tuples(find_phrases(index, windows, slop=1)) == [
        (1, "7", 1, 4, True),
        (1, "7", 5, 9, False),
    ]


def test_empty_tables(spark):
    assert (
        collect_tuples(
            contamination(
                documents(spark, {}),
                make_dataframe(spark, BENCHMARK_SCHEMA, [(1, "a")]),
            )
        )
        == []
    )
    assert collect_tuples(
        contamination(
            documents(spark, {1: "a"}), make_dataframe(spark, BENCHMARK_SCHEMA, [])
        )
    ) == [(1, 1, 0, [], False)]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.BENCHMARK_CONTAMINATION_SQL, sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(
        queries.benchmark_contamination(spark, sample_dir).toArrow(), expected
    )
