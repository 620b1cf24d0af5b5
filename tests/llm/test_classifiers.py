"""Tests for the quality and toxicity classifiers: gradient checks, model-specific behavior and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changefold.llm import queries
from changefold.llm.corpus import read_corpus_table
from changefold.llm.learning import SampleConfig
from changefold.llm.passages import passage_features
from changefold.llm.quality import AttentionPass, fit_quality, train_attention
from changefold.llm.texts import iter_text_blocks
from changefold.llm.toxicity import FactorizationPass, fit_toxicity, hashed_terms
from tests.building import make_dataframe
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text

LABEL_SCHEMA = "doc_id long, label int"


def compute_accuracy(model, docs_df, labels: dict[int, int]) -> float:
    scores = dict(collect_tuples(docs_df.select("doc_id", model.score(F.col("text")))))
    return np.mean(
        [(scores[doc_id] >= 0.5) == label for doc_id, label in labels.items()]
    )


def assert_gradients_match_finite_differences(
    forward, parameters: dict, labels: np.ndarray
) -> None:
    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - forward().scores)).mean()

    for name, gradient in forward().gradients(labels).items():
        for index in np.ndindex(gradient.shape):
            parameters[name][index] += 1e-6
            perturbed_loss = compute_loss()
            parameters[name][index] -= 1e-6
            assert gradient[index] == pytest.approx(
                (perturbed_loss - compute_loss()) / 1e-6, abs=1e-4
            )


def test_gated_attention_gradients():
    rng = np.random.default_rng(0)
    passages = rng.normal(size=(7, 3))
    offsets = np.array([0, 1, 4, 7])
    labels = np.array([1.0, 0.0, 1.0])
    trained_parameters = train_attention(
        passages, offsets, labels, width=4, n_steps=1
    ).parameters
    parameters = {
        name: rng.normal(size=values.shape)
        for name, values in trained_parameters.items()
    }
    assert_gradients_match_finite_differences(
        lambda: AttentionPass(parameters, passages, offsets), parameters, labels
    )


def test_factorization_machine_gradients_and_pairwise_interactions():
    rng = np.random.default_rng(0)
    parameters = {
        "bias": rng.normal(size=1),
        "weights": rng.normal(size=4),
        "factors": rng.normal(size=(2, 4)),
    }
    terms = np.array([0, 1, 1, 2, 3])
    offsets = np.array([0, 2, 2, 5])
    labels = np.array([1.0, 0.0, 0.0])
    logit = (
        parameters["bias"][0]
        + parameters["weights"][:2].sum()
        + parameters["factors"][:, :2].prod(axis=1).sum()
    )
    assert FactorizationPass(parameters, terms, offsets).scores[0] == pytest.approx(
        1 / (1 + np.exp(-logit))
    )
    assert_gradients_match_finite_differences(
        lambda: FactorizationPass(parameters, terms, offsets), parameters, labels
    )


@pytest.mark.parametrize("features", [passage_features, hashed_terms])
def test_features_are_independent_of_batching(features):
    texts = ["", "a a a", random_text(random.Random(1), 400), " ", "", "a a b!", ""]
    [combined_block] = iter_text_blocks([pa.record_batch({"text": texts})])
    per_text_blocks = iter_text_blocks(
        pa.record_batch({"text": [text]}) for text in texts
    )
    assert np.array_equal(
        features(combined_block)[0],
        np.concatenate([features(block)[0] for block in per_text_blocks]),
    )


def test_attention_detects_corrupted_passage_at_end_of_long_text(spark):
    rng = random.Random(1)

    def make_noise() -> str:
        # Synthetic text that simulates a corrupted passage.
        return "".join(rng.choices("#$%&* x", k=600))

    labels = {doc_id: doc_id % 2 for doc_id in range(300)}
    texts = {
        i: random_text(rng, rng.randrange(200, 1200))
        + ("" if is_clean else make_noise())
        for i, is_clean in labels.items()
    }
    docs_df = documents(spark, texts | {1000: random_text(rng, 6000) + make_noise()})
    model = fit_quality(
        docs_df, make_dataframe(spark, LABEL_SCHEMA, list(labels.items())[:200])
    )
    assert compute_accuracy(model, docs_df, dict(list(labels.items())[200:])) >= 0.98
    [explanation] = collect_dicts(model.explain(docs_df.filter("doc_id = 1000")))
    assert explanation["score"] < 0.5 < sum(explanation["attention"][-2:])


def test_factors_learn_interactions_that_linear_weights_cannot(spark):
    # Synthetic insults and groups: each insult is toxic when paired with one group and harmless with the other.
    rng = random.Random(1)
    pairs = {doc_id: (rng.randrange(2), rng.randrange(2)) for doc_id in range(1200)}
    docs_df = documents(
        spark,
        {
            i: f"insult{a} {random_text(rng, 12, 300)} group{b}"
            for i, (a, b) in pairs.items()
        },
    )
    labels = [(doc_id, int(a == b)) for doc_id, (a, b) in pairs.items()]
    train_labels_df = make_dataframe(spark, LABEL_SCHEMA, labels[:900])
    held_out_labels = dict(labels[900:])
    assert (
        compute_accuracy(
            fit_toxicity(docs_df, train_labels_df), docs_df, held_out_labels
        )
        >= 0.98
    )
    assert (
        compute_accuracy(
            fit_toxicity(docs_df, train_labels_df, n_factors=0),
            docs_df,
            held_out_labels,
        )
        <= 0.8
    )


def test_sampling_respects_limits_and_ignores_invalid_labels(spark):
    docs_df = documents(
        spark, {doc_id: f"{min(doc_id, 49):010}" for doc_id in range(100)}
    )
    invalid_labels = [(0, 0), (0, 1), (1, None), (2, 7), (None, 1), (555, 1)]
    labels_df = make_dataframe(
        spark,
        LABEL_SCHEMA,
        [*invalid_labels, *((doc_id, 1) for doc_id in range(3, 100))],
    )

    def count_sampled(config: SampleConfig) -> int:
        return len(config.collect(docs_df, labels_df, hashed_terms, np.uint32)[2])

    assert [
        count_sampled(SampleConfig(1000, 10_000)),
        count_sampled(SampleConfig(5, 10_000)),
        count_sampled(SampleConfig(1000, 125)),
    ] == [47, 5, 12]


@pytest.mark.parametrize(("fit", "prior"), [(fit_quality, 0.5), (fit_toxicity, 0.1)])
def test_scores_edge_case_rows_with_or_without_training_labels(spark, fit, prior):
    docs_df = documents(spark, {1: "x" * 3_000_000}, EDGE_CASE_ROWS)

    def fit_and_score(labels: list[tuple], df=docs_df) -> list[float]:
        return [
            score
            for (score,) in collect_tuples(
                df.select(
                    fit(df, make_dataframe(spark, LABEL_SCHEMA, labels)).score(
                        F.col("text")
                    )
                )
            )
        ]

    assert fit_and_score([]) == pytest.approx([prior] * 9)
    assert [
        0 <= score <= 1 for score in fit_and_score([(-5, 0), (-2, 1), (-1, 1)])
    ] == [True] * 9
    assert fit_and_score([(1, 1)], docs_df.limit(0)) == []


@pytest.mark.parametrize(
    ("query", "label", "folds", "least_f1"),
    [
        (queries.quality_scores, "quality", (3, 1), 0.99),
        (queries.toxicity_scores, "toxic", (5, 0), 0.85),
    ],
)
def test_held_out_f1_on_larger_sample_corpus(
    spark, sample_dir, tmp_path, query, label, folds, least_f1
):
    """Held-out labels are flipped in the input table, so any leakage into training would fail the test."""
    data_dir = f"{sample_dir}/../sf0.1"
    true_labels = dict(
        collect_tuples(read_corpus_table(spark, data_dir, "labels"), "doc_id", label)
    )
    held_out_ids = {
        doc_id
        for doc_id in true_labels
        if zlib.crc32(str(doc_id).encode()) % folds[0] == folds[1]
    }
    input_labels = [
        value ^ (doc_id in held_out_ids) for doc_id, value in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), label: input_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")

    rows = [
        row
        for row in collect_dicts(query(spark, str(tmp_path)))
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert {row["doc_id"] for row in rows} == held_out_ids
    true_positives = sum(row["predicted"] & true_labels[row["doc_id"]] for row in rows)
    assert (
        2
        * true_positives
        / sum(row["predicted"] + true_labels[row["doc_id"]] for row in rows)
        >= least_f1
    )
