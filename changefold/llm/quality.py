"""A quality classifier that learns from document labels which passages to look at.

The model is that of Ilse et al., "Attention-based Deep Multiple Instance Learning" (2018). A document is a bag
of passages. Each is encoded, gated attention weighs the encodings, and their weighted mean is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_lists,
)
from changefold.llm.learning import (
    Adam,
    Parameters,
    SampleConfig,
    minibatches,
    score_column,
    sigmoid,
)
from changefold.llm.passages import N_FEATURES, passage_features
from changefold.llm.texts import TextBlock, map_text_blocks

QUALITY_SAMPLE_CONFIG = SampleConfig(max_examples=12_000, max_bytes=32 * 1024 * 1024)


class AttentionPass:
    """One pass of the network over bags of passages; bag i has ``passages[bounds[i]:bounds[i + 1]]``."""

    def __init__(
        self, parameters: Parameters, passages: np.ndarray, bounds: np.ndarray
    ) -> None:
        self._parameters = parameters
        self._passages = passages
        self._firsts = bounds[:-1]
        self._bags = parent_indices(np.diff(bounds))
        self._encoded = np.maximum(
            passages @ parameters["encoder"] + parameters["encoder_bias"], 0
        )
        self._content = np.tanh(self._encoded @ parameters["content"])
        self._gate = sigmoid(self._encoded @ parameters["gate"])
        energy = (self._content * self._gate) @ parameters["attention"]
        weights = np.exp(energy - np.maximum.reduceat(energy, self._firsts)[self._bags])
        self.attention = weights / self._bag_sums(weights)[self._bags]
        self._pooled = self._bag_sums(self.attention[:, None] * self._encoded)
        self.scores = sigmoid(
            self._pooled @ parameters["output"] + parameters["output_bias"]
        )

    def gradients(self, labels: np.ndarray) -> Parameters:
        """The gradients of the mean cross-entropy."""
        parameters = self._parameters
        d_logit = (self.scores - labels) / len(labels)
        d_pooled = np.outer(d_logit, parameters["output"])[self._bags]
        d_attention = (d_pooled * self._encoded).sum(axis=1)
        d_energy = self.attention * (
            d_attention - self._bag_sums(self.attention * d_attention)[self._bags]
        )
        d_product = np.outer(d_energy, parameters["attention"])
        d_content = d_product * self._gate * (1 - np.square(self._content))
        d_gate = d_product * self._content * self._gate * (1 - self._gate)
        through_attention = (
            d_content @ parameters["content"].T + d_gate @ parameters["gate"].T
        )
        d_encoded = (self.attention[:, None] * d_pooled + through_attention) * (
            self._encoded > 0
        )
        return {
            "encoder": self._passages.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": self._encoded.T @ d_content,
            "gate": self._encoded.T @ d_gate,
            "attention": d_energy @ (self._content * self._gate),
            "output": d_logit @ self._pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _bag_sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._firsts)


@dataclass(frozen=True)
class QualityModel:
    """A fitted network, and the mean passage that its inputs are centred on."""

    parameters: Parameters
    centre: np.ndarray

    def score(self, text: Column) -> Column:
        """The probability that a text is good, from all its passages. A null text is scored as an empty one."""
        return score_column(text, lambda block: self._run(block)[0].scores)

    def explain(self, docs: DataFrame) -> DataFrame:
        """For every row: ``doc_id``, ``score`` and the ``attention`` that each of its passages got, in order."""

        def explain_block(block: TextBlock) -> pa.RecordBatch:
            run, bounds = self._run(block)
            attention = to_lists(run.attention, bounds)
            return pa.record_batch(
                {
                    "doc_id": block.rows["doc_id"],
                    "score": run.scores,
                    "attention": attention,
                }
            )

        texts = docs.select(F.col("doc_id").cast("long"), "text")
        return map_text_blocks(
            texts, explain_block, "doc_id long, score double, attention array<double>"
        )

    def _run(self, block: TextBlock) -> tuple[AttentionPass, np.ndarray]:
        passages, bounds = passage_features(block)
        return AttentionPass(self.parameters, passages - self.centre, bounds), bounds


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample: SampleConfig = QUALITY_SAMPLE_CONFIG
) -> QualityModel:
    """Fit the model on a bounded ``sample`` of the labelled documents; label 1 is good.

    Only the texts are inputs. Without any example, every text scores one half.
    """

    def flat_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        passages, bounds = passage_features(block)
        return passages.astype(np.float16).ravel(), bounds * N_FEATURES

    values, bounds, targets = sample.collect(docs, labels, flat_features, np.float16)
    return train_attention(
        values.reshape(-1, N_FEATURES), bounds // N_FEATURES, targets, sample.seed
    )


def train_attention(
    passages: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    seed: int = 0,
    width: int = 32,
    n_steps: int = 600,
    decay: float = 1e-5,
) -> QualityModel:
    """Minimise the cross-entropy of the bags' labels, plus ``decay`` times the squared parameters."""
    random = np.random.default_rng(seed)
    n_features, half = passages.shape[1], width // 2
    parameters = {
        "encoder": random.normal(0, n_features**-0.5, (n_features, width)),
        "encoder_bias": np.zeros(width),
        "content": random.normal(0, width**-0.5, (width, half)),
        "gate": random.normal(0, width**-0.5, (width, half)),
        "attention": random.normal(0, half**-0.5, half),
        "output": np.zeros(width),
        "output_bias": np.zeros(1),
    }
    centre = passages.sum(axis=0, dtype=float) / max(len(passages), 1)
    sizes = np.diff(bounds)
    optimiser = Adam(parameters, 0.01, n_steps)
    for bags in minibatches(len(labels), 96, n_steps, random):
        run = AttentionPass(
            parameters,
            passages[concat_ranges(bounds[bags], sizes[bags])] - centre,
            lengths_to_offsets(sizes[bags]),
        )
        gradients = run.gradients(labels[bags])
        optimiser.step(
            {
                name: gradient + 2 * decay * parameters[name]
                for name, gradient in gradients.items()
            }
        )
    return QualityModel(parameters, centre)
