"""Helpers for reading corpus tables and for deduplicating and filtering their rows by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.operators.keyed import broadcast_if_small
from changefold.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``benchmark``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, so that operators can identify rows by id in their results.

    Rows with a null id are dropped. Among duplicates, the row with the greatest ``content_col`` is kept.
    The check for duplicates shuffles only the ids.
    """
    non_null = df.filter(F.col(id_col).isNotNull())
    if non_null.groupBy(id_col).count().filter("count > 1").isEmpty():
        return non_null
    packed = non_null.select(id_col, content_col, F.struct("*").alias("row"))
    return (
        packed.groupBy(id_col)
        .agg(F.max_by("row", F.struct(content_col, F.to_json("row"))).alias("row"))
        .select("row.*")
    )


def filter_by_doc_ids(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``doc_id`` appears in ``selected``.

    The ids are size-checked and broadcast if small enough, which avoids shuffling ``docs``.
    """
    ids = broadcast_if_small(selected.select(F.col("doc_id").alias("chosen_id")))
    return docs.join(ids, docs["doc_id"] == ids["chosen_id"], "left_semi")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes, which operators use to split work into bounded chunks."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
