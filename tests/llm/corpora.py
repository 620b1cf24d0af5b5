"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "count",
    "items",
    "score",
    "label",
    "copies",
    "shard",
    "slot",
    "segment",
    "position",
    "part",
    "content",
    "chosen_id",
    "_key",
    "_slice",
    "_join_key",
    "a.b",
)

# Includes a null ID, a duplicate row and two different texts with the same ID.
# ``deduplicate_by_id`` resolves these rows to the documents in ``EDGE_CASE_TEXTS``.
EDGE_CASE_ROWS = [
    (None, "no id"),
    (-5, None),
    (-4, ""),
    (-3, " \t\n"),
    (-2, "twice"),
    (-2, "twice"),
    (-1, "lesser"),
    (-1, "more"),
]
EDGE_CASE_TEXTS = {-5: "", -4: "", -3: " \t\n", -2: "twice", -1: "more"}


def words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words, some containing non-ASCII letters."""
    return [
        f"{'wäx'[word_id % 3]}{word_id}"
        for word_id in rng.choices(range(vocab_size), k=n_words)
    ]


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(words(rng, n_words, vocab_size))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(*(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS), "*")


def documents(
    spark: SparkSession,
    texts: Mapping[int, str | None],
    extra_rows: Sequence[tuple] = (),
) -> DataFrame:
    """Build a three-partition documents DataFrame from texts keyed by ID, adding ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        make_dataframe(
            spark, DOCUMENT_SCHEMA, [*texts.items(), *extra_rows]
        ).repartition(3)
    )
