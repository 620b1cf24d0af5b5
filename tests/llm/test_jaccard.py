"""Tests comparing the Jaccard similarity join with a brute-force comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from changefold.llm import queries, queries_sql, screening
from changefold.llm.arrays import lengths_to_offsets
from changefold.llm.jaccard import (
    SimilarityConfig,
    near_duplicate_classes,
    find_similar_pairs,
    sparse_product,
)
from tests.comparing import assert_same_table, run_sql, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    words,
)


def shingles(text: str, n_words: int) -> frozenset:
    tokens = text.encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + n_words])
        for i in range(max(len(tokens) - n_words + 1, bool(tokens)))
    )


def all_links(shingle_sets: dict[int, frozenset], min_percent: int) -> list[tuple]:
    pairs = combinations(sorted(shingle_sets.items()), 2)
    return [
        (i, j, len(a & b))
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= min_percent * len(a | b)
    ]


def brute_force_clusters(
    texts: dict[int, str], config: SimilarityConfig
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, config.n_words) for doc_id, text in texts.items()
    }
    clusters = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id, _ in all_links(shingle_sets, config.min_percent):
        min_label, max_label = sorted((clusters[left_id], clusters[right_id]))
        if min_label != max_label:
            clusters = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in clusters.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), label) for doc_id, label in clusters.items()
    )


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for word in words(rng, n_edits):
        edited[rng.randrange(len(edited))] = word
    return edited


@pytest.fixture(scope="module")
def tangled() -> dict[int, str]:
    """Generate short texts from a small vocabulary, so many pairs fall on either side of any similarity threshold."""
    rng = random.Random(2)
    return {
        doc_id: random_text(rng, rng.randrange(1, 14), 16)
        for doc_id in rng.sample(range(10_000), 200)
    }


def test_clusters_duplicates_transitive_chains_large_groups_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(screening, "BUCKET_ENTRIES", 30_000)
    rng = random.Random(1)
    base_words, chain_words, long_doc_words, shared_prefix = (
        words(rng, 100),
        words(rng, 100),
        words(rng, 30_000),
        random_text(rng, 40),
    )
    texts = {
        1: "a b c d e f g",
        2: "A\tB c  d e f g h",
        3: "p q r s t u",
        4: "p q r s t u v",
        5: "É short",
        6: "É SHORT\n",
        7: "é short",
        8: "z " * 5,
        9: "z " * 50,
        10: " ".join(long_doc_words),
        11: " ".join(apply_random_edits(rng, long_doc_words, 200)),
        **{
            100 + n: " ".join(apply_random_edits(rng, base_words, rng.randrange(5)))
            for n in range(220)
        },
        **{
            900 - n: " ".join(chain_words := apply_random_edits(rng, chain_words, 2))
            for n in range(12)
        },
        **{
            1000 + n: f"{shared_prefix} {random_text(rng, rng.randrange(5, 30))}"
            for n in range(40)
        },
    }
    clusters = collect_tuples(
        near_duplicate_classes(documents(spark, texts, EDGE_CASE_ROWS))
    )
    assert clusters == brute_force_clusters(texts | EDGE_CASE_TEXTS, SimilarityConfig())
    assert [label for _, _, label in clusters[:16]] == [
        -5,
        -4,
        -3,
        -2,
        -1,
        1,
        1,
        3,
        4,
        5,
        5,
        7,
        8,
        8,
        10,
        10,
    ]


def test_clusters_match_brute_force_with_small_blocks_and_frequent_shingles(
    spark, tangled
):
    config = SimilarityConfig(n_words=1, min_percent=70, block_rows=6)
    assert collect_tuples(
        near_duplicate_classes(documents(spark, tangled), config)
    ) == brute_force_clusters(tangled, config)


def test_similar_pairs_and_representatives_match_brute_force(spark, tangled):
    pairs_df, members_df = find_similar_pairs(
        documents(spark, tangled),
        SimilarityConfig(n_words=1, min_percent=60, block_rows=16),
    )
    representatives = {}
    for doc_id, text in sorted(tangled.items()):
        representatives.setdefault(shingles(text, 1), doc_id)
    assert collect_tuples(pairs_df, "one", "other", "overlap") == all_links(
        {doc_id: shingle_set for shingle_set, doc_id in representatives.items()}, 60
    )
    assert dict(collect_tuples(members_df, "doc_id", "representative")) == {
        i: representatives[shingles(t, 1)] for i, t in tangled.items()
    }


def test_no_documents(spark):
    assert near_duplicate_classes(documents(spark, {})).isEmpty()


@given(*[st.lists(st.sets(st.integers(-9, 9)), max_size=6)] * 2)
def test_sparse_product_counts_shared_columns(left, right):
    def to_csr(rows):
        return np.array(
            [column for row in rows for column in row], int
        ), lengths_to_offsets([len(row) for row in rows])

    assert sparse_product(*to_csr(left), *to_csr(right)).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_CLASSES_SQL, sample_dir)
    assert_same_table(queries.near_duplicates(spark, sample_dir).toArrow(), expected)
