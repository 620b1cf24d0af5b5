"""From raw documents to token files: quality filter, near duplicates, decontamination, mixing and encoding.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``. The data directory must contain the ``documents``,
``labels`` and ``benchmark`` tables. Set the ``TOKENIZER_DIR`` environment variable to the tokenizer directory.

Every stage except the last returns rows from its input and preserves all columns, regardless of their names.
Null text is treated as empty, and an empty input produces an empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold import build_session
from changefold.folders import discarding_intermediates, materialize
from changefold.llm.corpus import (
    deduplicate_by_id,
    read_corpus_table,
    filter_by_doc_ids,
)
from changefold.llm.decontamination import contamination
from changefold.llm.jaccard import near_duplicate_classes
from changefold.llm.mixing import mix_plan, repeat_documents
from changefold.llm.queries import (
    MIX_CONFIG,
    SCORE_THRESHOLD,
    quality_model,
    tokenize_to_files,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the quality classifier scores below the threshold. Each row is scored on its text only."""
    return docs.filter(
        quality_model(spark, sf_dir).score(F.col("text")) >= SCORE_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id.

    Documents with no words are kept; rows with a null id are dropped.
    """
    return filter_by_doc_ids(
        deduplicate_by_id(docs),
        near_duplicate_classes(docs).filter("doc_id = component_id"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by id and drop documents that share an n-gram with the benchmark or have a null id."""
    report = contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return filter_by_doc_ids(deduplicate_by_id(docs), report.filter("NOT contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears once per time sampled, with its original id."""
    return repeat_documents(docs, mix_plan(docs, **MIX_CONFIG))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Tokenize every row to files, by default in a new work directory. Return each row's location and checksum."""
    return tokenize_to_files(docs, output)


STAGES = [
    ("quality_filter", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``, materializing intermediate results as Parquet between stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, encode) = STAGES
    with discarding_intermediates(spark):
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return (
            encode(spark, docs, sf_dir, output)
            if output
            else encode(spark, docs, sf_dir)
        )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the token files")
    args = parser.parse_args()
    manifest = run(build_session(), args.data_dir, args.output)
    manifest.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
