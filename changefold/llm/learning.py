"""Shared classifier utilities: bounded sampling of labelled texts, an optimiser, and a scoring UDF."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.llm.arrays import from_binary, to_binary
from changefold.llm.corpus import deduplicate_by_id
from changefold.llm.texts import (
    TextBlock,
    map_text_blocks,
    iter_text_blocks,
    text_bytes,
)

Parameters = dict[str, np.ndarray]
FeatureExtractor = Callable[[TextBlock], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SampleConfig:
    """Training sample limits: at most ``max_examples`` untruncated texts, totalling at most ``max_bytes``.

    Texts are sampled randomly using ``seed``. Duplicate texts count once, and any text larger than a tenth of
    ``max_bytes`` is excluded.
    """

    max_examples: int
    max_bytes: int
    seed: int = 0

    def collect(
        self,
        docs: DataFrame,
        labels: DataFrame,
        extract_features: FeatureExtractor,
        dtype: type,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Collect the sample's flat features, offsets and labels. Features are computed on the executors.

        ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, as are documents with
        conflicting labels. Documents are first deduplicated with ``deduplicate_by_id``.
        """

        def featurize(block: TextBlock) -> pa.RecordBatch:
            return block.rows.drop_columns(["text"]).append_column(
                "features", to_binary(*extract_features(block))
            )

        texts = deduplicate_by_id(docs).select(F.col("doc_id").cast("long"), "text")
        mean_label = F.avg(F.col("label").cast("int")).alias("label")
        valid_labels = (
            labels.filter("int(label) IN (0, 1)")
            .groupBy("doc_id")
            .agg(mean_label)
            .filter("label IN (0, 1)")
        )
        size = F.zeroifnull(F.octet_length("text")).alias("size")
        text_hash = F.xxhash64("text").alias("content")
        metadata = texts.select("doc_id", size, text_hash).join(valid_labels, "doc_id")
        deduplicated = metadata.groupBy("content", "size", "label").agg(
            F.min("doc_id").alias("doc_id")
        )
        random_order = [F.xxhash64("doc_id", F.lit(self.seed)), F.col("doc_id")]
        eligible = deduplicated.filter(F.col("size") <= self.max_bytes // 10).orderBy(
            *random_order
        )
        in_budget = F.sum("size").over(Window.orderBy(*random_order)) <= self.max_bytes
        sample = (
            eligible.limit(self.max_examples)
            .withColumn("fits", in_budget)
            .filter("fits")
            .select("doc_id", "label")
        )
        examples = texts.join(F.broadcast(sample), "doc_id")
        table = map_text_blocks(
            examples, featurize, "doc_id long, label double, features binary"
        ).toArrow()
        table = table.sort_by("doc_id")
        return *from_binary(table["features"], dtype), table["label"].to_numpy()


def minibatches(
    n_examples: int, batch_size: int, n_steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield a random batch of example indices for each step, or nothing if there are no examples."""
    for _ in range(n_steps if n_examples else 0):
        yield rng.choice(n_examples, min(batch_size, n_examples), replace=False)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), with a learning rate that decays linearly to zero over ``n_steps``."""

    def __init__(
        self, parameters: Parameters, learning_rate: float, n_steps: int
    ) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._n_steps = n_steps
        self._done = 0
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Parameters) -> None:
        """Apply one gradient descent update to the parameters in place."""
        learning_rate = self._rate * (1 - self._done / self._n_steps)
        self._done += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (np.square(gradient) - self._squares[name])
            rms = np.sqrt(self._squares[name] / (1 - 0.999**self._done))
            self._parameters[name] -= (
                learning_rate * self._means[name] / (1 - 0.9**self._done) / (rms + 1e-8)
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def score_column(
    text: Column,
    score_fn: Callable[[TextBlock], np.ndarray],
    block_bytes: int = 1024 * 1024,
) -> Column:
    """Score each full text with an Arrow UDF, one block at a time and without a shuffle."""

    def score_texts(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts})], block_bytes)
        return pa.array(np.concatenate([np.empty(0), *map(score_fn, blocks)]))

    return F.arrow_udf(score_texts, "double")(text_bytes(text))
