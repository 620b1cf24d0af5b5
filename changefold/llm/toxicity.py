"""Toxicity classifier with pairwise term interactions: a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a short vector of latent factors. A text's logit sums the weights of its terms and
the dot products of their factors for every pair, so an insult and a group name can score higher together than
separately. Features are binary (term presence), so a few toxic words count as much in a long text as in a short one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from changefold.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from changefold.llm.learning import (
    Adam,
    Parameters,
    SampleConfig,
    minibatches,
    score_column,
    sigmoid,
)
from changefold.llm.texts import ALPHANUMERIC_PATTERN, TextBlock

TOXICITY_SAMPLE_CONFIG = SampleConfig(max_examples=25_000, max_bytes=64 * 1024 * 1024)

# Critical value of the G statistic at p ~ 0.001. Terms far above it get only a fraction of the L1 penalty.
_SIGNIFICANCE_THRESHOLD = 10.8
_MIN_PENALTY_WEIGHT = 0.03


def hashed_terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 32-bit word hashes of each text as a flat array, with per-text offsets."""
    words = block.words(ALPHANUMERIC_PATTERN)
    keys = np.sort(words.owners().astype(np.uint64) << 32 | words.hashes() >> 32)
    keys = keys[find_runs(keys)[0]]
    return keys.astype(np.uint32), np.searchsorted(
        keys, np.arange(len(block) + 1, dtype=np.uint64) << 32
    )


class FactorizationPass:
    """A forward pass over a batch of texts, where text i has the term ids ``term_ids[offsets[i]:offsets[i + 1]]``."""

    def __init__(
        self, parameters: Parameters, term_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._factors = parameters["factors"]
        self._terms = term_ids
        self._texts = parent_indices(np.diff(offsets))
        # Compute the pairwise interactions in linear time as (square of the sum - sum of the squares) / 2.
        unary = parameters["weights"] - np.square(self._factors).sum(axis=0) / 2
        totals = np.array(
            [
                np.bincount(self._texts, row[term_ids], len(offsets) - 1)
                for row in (unary, *self._factors)
            ]
        )
        self._sums = totals[1:]
        self.scores = sigmoid(
            parameters["bias"] + totals[0] + np.square(self._sums).sum(axis=0) / 2
        )

    def gradients(self, labels: np.ndarray) -> Parameters:
        """Return the gradients of the mean cross-entropy loss."""
        d_logit = (self.scores - labels) / len(labels)
        by_text = (d_logit, *(d_logit * self._sums))
        by_term = np.array(
            [
                np.bincount(self._terms, row[self._texts], self._factors.shape[1])
                for row in by_text
            ]
        )
        d_factors = by_term[1:] - self._factors * by_term[0]
        return {
            "bias": d_logit.sum(keepdims=True),
            "weights": by_term[0],
            "factors": d_factors,
        }


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine. Term i has the hash ``vocabulary[i]``; out-of-vocabulary terms are ignored."""

    parameters: Parameters
    vocabulary: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, using all its words. Null or empty texts use only the bias."""
        return score_column(text, lambda block: self.score_terms(*hashed_terms(block)))

    def score_terms(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the toxicity probability of each text, given the output of ``hashed_terms``."""
        return FactorizationPass(
            self.parameters, *_lookup_term_ids(self.vocabulary, hashes, offsets)
        ).scores


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleConfig = TOXICITY_SAMPLE_CONFIG,
    n_factors: int = 4,
) -> ToxicityModel:
    """Fit the model on a bounded ``sample`` of the labelled documents; label 1 is toxic.

    Features come from the text only. With no training examples, every text scores 0.1.
    """
    return train_factorization_machine(
        *sample.collect(docs, labels, hashed_terms, np.uint32), n_factors, sample.seed
    )


def train_factorization_machine(
    hashes: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    n_factors: int = 4,
    seed: int = 0,
    n_terms: int = 4096,
    n_steps: int = 400,
    l1_strength: float = 0.07,
    l2_strength: float = 1.5,
) -> ToxicityModel:
    """Minimise cross-entropy with an adaptive L1 (lasso) penalty on weights and an L2 (ridge) penalty on factors.

    Both penalties scale with the square root of a term's frequency, as its chance correlation with the label does.
    The L1 penalty is reduced for statistically significant terms.
    """
    rng = np.random.default_rng(seed)
    vocabulary, frequencies, g_stats = _select_terms(hashes, offsets, labels, n_terms)
    term_ids, offsets = _lookup_term_ids(vocabulary, hashes, offsets)
    noise_scale = np.sqrt(frequencies) / max(len(labels), 1)
    penalty_weights = _MIN_PENALTY_WEIGHT + 1 / (
        1 + (g_stats / _SIGNIFICANCE_THRESHOLD) ** 4
    )
    l1_penalty = l1_strength * noise_scale * penalty_weights
    l2_penalty = l2_strength * noise_scale
    parameters = {
        "bias": np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 9)]),
        "weights": np.zeros(len(vocabulary)),
        "factors": rng.normal(0, 0.01, (n_factors, len(vocabulary))),
    }
    linear_optimizer = Adam(parameters, 0.2, n_steps)
    factor_optimizer = Adam(parameters, 0.02, n_steps)
    lengths = np.diff(offsets)
    for batch in minibatches(len(labels), 512, n_steps, rng):
        forward = FactorizationPass(
            parameters,
            term_ids[concat_ranges(offsets[batch], lengths[batch])],
            lengths_to_offsets(lengths[batch]),
        )
        gradients = forward.gradients(labels[batch])
        d_weights = gradients["weights"] + l1_penalty * np.sign(parameters["weights"])
        linear_optimizer.step({"bias": gradients["bias"], "weights": d_weights})
        factor_optimizer.step(
            {"factors": gradients["factors"] + l2_penalty * parameters["factors"]}
        )
    return ToxicityModel(parameters, vocabulary)


def _select_terms(
    hashes: np.ndarray, offsets: np.ndarray, labels: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, frequencies and G statistics of the most discriminative and the most frequent terms.

    The G statistic measures a term's association with either label. Frequent terms are included because they can
    matter in interactions even if they are uninformative alone.
    """
    unique_hashes, frequencies = np.unique(hashes, return_counts=True)
    toxic_ids = np.searchsorted(
        unique_hashes, np.sort(hashes[np.repeat(labels == 1, np.diff(offsets))])
    )
    toxic_counts = np.bincount(toxic_ids, minlength=len(unique_hashes))
    toxic_rate = (len(toxic_ids) + 1) / (len(hashes) + 2)
    g_stats = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / (rate * frequencies))
        for observed, rate in (
            (toxic_counts, toxic_rate),
            (frequencies - toxic_counts, 1 - toxic_rate),
        )
    )
    selected = np.union1d(
        *(
            metric.argsort(kind="stable")[-n_terms // 2 :]
            for metric in (g_stats, frequencies)
        )
    )
    selected = selected[frequencies[selected] > 1]
    return unique_hashes[selected], frequencies[selected], np.abs(g_stats[selected])


def _lookup_term_ids(
    vocabulary: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map hashes to vocabulary indices, dropping out-of-vocabulary terms and adjusting the offsets to match."""
    term_ids = pc.index_in(hashes, pa.array(vocabulary))
    matched_positions = np.flatnonzero(
        term_ids.is_valid().to_numpy(zero_copy_only=False)
    )
    return term_ids.drop_null().to_numpy().astype(int), np.searchsorted(
        matched_positions, offsets
    )
