"""Mix sources to target weights by capped water-filling, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.folders import keeps_only_result, materialize
from changefold.llm.corpus import deduplicate_by_id
from changefold.llm.texts import NON_WHITESPACE_PATTERN
from changefold.llm.totals import with_random_order_prefix_sum, with_prefix_sum
from changefold.operators.keyed import broadcast_if_small, lookup_join

Weights = Mapping[str | None, float] | Sequence[float]


@keeps_only_result
def mix_plan(
    docs: DataFrame, weights: Weights, budget: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Compute how many times each document appears in a mix of ``budget`` times the corpus word count.

    ``weights`` is either a mapping from source to weight, with unlisted sources weighted zero, or a sequence cycled
    over the sources in code point order, nulls last. The budget is allocated by weight, with each source capped at
    ``max_epochs`` times its size and any excess redistributed among the others. Each source then contributes
    every document once per full epoch, plus a seeded random sample for the remainder that brings it within
    half a document of its target.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source`` for the documents
    kept by ``deduplicate_by_id``. A null source is treated as a regular source, and a null text has no words. A source
    without words contributes nothing. If the caps cannot fill the budget, every weighted source contributes its cap.
    """
    word_count = F.zeroifnull(
        F.regexp_count("text", F.lit(f"{NON_WHITESPACE_PATTERN}+"))
    ).cast("long")
    doc_sizes = materialize(
        deduplicate_by_id(docs).select("doc_id", "source", word_count.alias("size"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(_with_weights(source_sizes, weights))
    targets = sources.withColumn(
        "target", _water_fill_target(sources, budget, max_epochs)
    ).drop("weight")

    with_offsets = with_random_order_prefix_sum(
        doc_sizes, "source", F.col("size"), "doc_id", seed, "words_before"
    )
    full_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    copies = full_epochs + (F.col("words_before") + F.col("size") / 2 < remainder).cast(
        "long"
    )
    sampled_words = copies * F.col("size")
    return lookup_join(with_offsets, targets, ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        copies.alias("copies"),
        "source",
    )


def repeat_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mix by repeating each row of ``docs``, unchanged, the number of times given by ``mix_plan``."""
    packed = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    selected = packed.join(
        broadcast_if_small(plan.filter("copies > 0").select("doc_id", "copies")),
        "doc_id",
    )
    return selected.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    indexed = with_prefix_sum(sources, F.lit(1), [F.asc_nulls_last("source")], "number")
    weight_array = F.lit([float(weight) for weight in weights])
    return indexed.withColumn(
        "weight", weight_array[F.col("number") % len(weights)]
    ).drop("number")


def _water_fill_target(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Compute target word counts by raising the level (words per unit of weight) until no more sources are capped."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return F.least(cap, weight * level)
        level = next_level
