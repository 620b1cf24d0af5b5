"""Test collision-counting nearest neighbour search against brute-force inner product search."""

import math

import numpy as np
import pytest

from changefold.llm import queries
from changefold.llm.corpus import read_corpus_table
from changefold.llm.neighbours import (
    IndexShard,
    build_index,
    nearest_neighbours,
    recall,
)
from tests.building import make_dataframe
from tests.comparing import collect_tuples
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(
    vectors: dict[int, list], query_ids, k: int
) -> dict[tuple, float]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbour_scores = {}
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_k = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][:k]
        neighbour_scores |= {(query_id, ids[row]): scores[row] for row in top_k}
    return neighbour_scores


def compute_recall(neighbours_df, exact_scores: dict[tuple, float]) -> float:
    scores = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in collect_tuples(neighbours_df)
    }
    assert len(scores) == len(exact_scores)
    assert all(
        scores[pair] == pytest.approx(exact_scores[pair], rel=1e-12)
        for pair in scores.keys() & exact_scores.keys()
    )
    return len(scores.keys() & exact_scores.keys()) / len(exact_scores)


def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.3, (3000, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = with_conflicting_columns(
        make_dataframe(spark, VECTOR_SCHEMA, list(vectors.items()))
    )
    index = build_index(vectors_df, shard_rows=1000)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    exact_scores = brute_force_neighbours(vectors, range(0, 3000, 50), 10)

    approximate_df, exact_df = (
        nearest_neighbours(index, queries_df, 10, miss_rate, block_rows=25)
        for miss_rate in (0.05, 0)
    )
    assert compute_recall(exact_df, exact_scores) == 1
    assert recall(approximate_df, exact_df) == pytest.approx(
        measured_recall := compute_recall(approximate_df, exact_scores)
    )
    assert measured_recall >= 0.95


def test_collision_counting_prunes_most_candidates():
    vectors = np.random.default_rng(1).normal(size=(8000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    shard = IndexShard.build(np.arange(8000), vectors, n_lines=96, seed=0)
    candidate_counts = [
        len(ids) for _, ids, _ in shard.search(np.arange(30), vectors[:30], 20, 0.05)
    ]
    assert len(candidate_counts) == 30 and np.mean(candidate_counts) < 8000 / 2


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (4, [-1.0, 0.0, 9.0]),
    ]
    vectors_df = make_dataframe(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)],
    )
    neighbours_df = nearest_neighbours(
        build_index(vectors_df, shard_rows=2),
        vectors_df.filter("vec_id = 1 OR vec_id >= 10"),
        20,
    )
    assert collect_tuples(neighbours_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_no_candidates_returns_no_neighbours(spark, rows):
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, rows)
    assert (
        collect_tuples(nearest_neighbours(build_index(vectors_df), vectors_df, 5)) == []
    )


def test_similar_embeddings_query_recall_on_sample_corpus(spark, sample_dir):
    vectors = dict(
        collect_tuples(
            read_corpus_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    exact_scores = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        compute_recall(queries.similar_embeddings(spark, sample_dir), exact_scores)
        >= 0.95
    )
