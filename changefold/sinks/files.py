"""Exports to plain files, for other systems to read. They refuse a folder that already exists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.sources.tables import LOSSLESS_FILE_OPTIONS


def export_collection(
    documents: DataFrame, path: str, file_format: str = "json"
) -> None:
    """Write documents so that ``scan_collection`` reads back exactly the same values."""
    documents.write.save(path, file_format, **LOSSLESS_FILE_OPTIONS)


def export_json_lines(documents: DataFrame, json_column: str, path: str) -> None:
    """Write a JSON string column as JSON Lines, partitioned by ``coll_name``."""
    # Replacing line breaks is safe: valid JSON allows them only as whitespace between tokens.
    documents.select(
        "coll_name", F.translate(json_column, "\r\n", "  ")
    ).write.partitionBy("coll_name").text(path)
