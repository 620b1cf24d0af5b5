"""Queries that run the corpus operators with production settings over full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.folders import materialize, new_work_path
from changefold.llm.corpus import read_corpus_table
from changefold.llm.decontamination import contamination
from changefold.llm.jaccard import near_duplicate_classes
from changefold.llm.mixing import mix_plan
from changefold.llm.neighbours import build_index, nearest_neighbours
from changefold.llm.quality import QualityModel, fit_quality
from changefold.llm.sharding import assign_shards
from changefold.llm.suffixes import remove_duplicate_substrings
from changefold.llm.texts import with_text_bytes
from changefold.llm.token_files import read_token_files, write_token_files
from changefold.llm.toxicity import ToxicityModel, fit_toxicity

# (number of folds, held-out fold). Documents are assigned to folds by the CRC-32 of their id.
QUALITY_FOLDS = (3, 1)
TOXICITY_FOLDS = (5, 0)
SCORE_THRESHOLD = 0.5
MIX_CONFIG = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}
TOKENIZER_NAME = "byte_bpe_50k.json"
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
N_NEIGHBOURS = 20
QUERY_ID_STEP = 20


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 100-byte substrings; return per-document removal counts and a hash of the kept text."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word contribution to a mix of 150% of the corpus, capped at two epochs per source."""
    return mix_plan(read_corpus_table(spark, data_dir, "documents"), **MIX_CONFIG)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components linked by Jaccard similarity >= 0.75 on five-word shingles."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with one of three folds held out."""
    return _score_documents(
        read_corpus_table(spark, data_dir, "documents"),
        quality_model(spark, data_dir),
        QUALITY_FOLDS,
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents outside the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_quality(
        docs, _training_labels(spark, data_dir, "quality", QUALITY_FOLDS)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one of five folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _score_documents(
        docs,
        fit_toxicity(docs, _training_labels(spark, data_dir, "toxic", TOXICITY_FOLDS)),
        TOXICITY_FOLDS,
    )


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, then read back each document's location and checksum."""
    return tokenize_to_files(read_corpus_table(spark, data_dir, "documents"))


def tokenize_to_files(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and return the documents they contain, each with the CRC-32 of its token ids.

    ``path`` defaults to a new work directory, and ``tokenizer_dir`` to the ``TOKENIZER_DIR`` environment variable.
    """
    path = path or new_work_path(docs.sparkSession, "tokens")
    write_token_files(
        docs,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
    )
    return (
        read_token_files(docs.sparkSession, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding id."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return nearest_neighbours(build_index(vectors), queries, N_NEIGHBOURS)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    doc_stats = with_text_bytes(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.octet_length("text").cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    assignments = assign_shards(
        materialize(doc_stats),
        F.col("digest"),
        F.col("size"),
        F.col("doc_id"),
        N_SHARDS,
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, folds: tuple[int, int]
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out(*folds))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _score_documents(
    docs: DataFrame, model: QualityModel | ToxicityModel, folds: tuple[int, int]
) -> DataFrame:
    scored_df = docs.select(
        "doc_id",
        _is_held_out(*folds).alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )
