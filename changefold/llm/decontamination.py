"""Detect benchmark passages in a training corpus using its positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefold.folders import keeps_only_result
from changefold.llm.postings import (
    build_index,
    find_phrases,
    indexed_documents,
    extract_terms,
)


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's sliding ``window``-word windows as ``item_id`` and ``terms``. A shorter item is one window.

    Items without words have no windows. Ids are cast to string, null to ""; rows sharing an id count as one item.
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(
        item_id, extract_terms(F.col("text")).alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = F.transform(starts, lambda start: F.slice("words", start, window))
    return items.select("item_id", F.explode(windows).alias("terms"))


@keeps_only_result
def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Build a temporary index of the documents and run ``measure_contamination`` on it."""
    return measure_contamination(build_index(docs), benchmark, window, slop)


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure how much of each indexed document is covered by matches of the ``benchmark_windows``.

    A match may contain up to ``slop`` extra words. Returns ``doc_id``, ``n_words``, the covered word count ``n_hit``,
    the sorted ``item_ids`` of the matching windows, and ``contaminated``. An empty benchmark matches nothing.
    """
    matches = find_phrases(index, benchmark_windows(benchmark, window), slop)
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_rows)), F.lit(0)
    )
    hits = (
        matches.withColumn("n_hit", newly_covered)
        .groupBy("doc_id")
        .agg(
            F.sum("n_hit").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    report = indexed_documents(index).join(hits, "doc_id", "left")
    return report.select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
