"""Storage and compaction of index records appended in daily batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from changefold.functions.times import utc_date
from changefold.operators.indices import INDEX_KEY, get_index_writes, get_latest_writes
from changefold.sinks.tables import BatchTable

_BATCH_KEY = ["index_name", "batch_date"]


class IndexBatchTable:
    """A table of all accepted index records, partitioned by index name and UTC arrival date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(spark, path, partition_by=_BATCH_KEY)

    def add(self, records: DataFrame) -> None:
        """Append the topic records that are valid index writes."""
        writes = get_index_writes(records).withColumn(
            "batch_date", utc_date(F.col("record_time"))
        )
        self.table.append(writes.hint("rebalance", *_BATCH_KEY))

    def documents(self) -> DataFrame:
        """Return the latest record for each document."""
        return get_latest_writes(self.table.read())

    def compact(self) -> DataFrame:
        """Rewrite the batches without superseded records and return each batch's size before and after.

        The compacted copy is committed only after it has been read back and verified to contain the same
        latest documents, so an interrupted or faulty compaction leaves the table unchanged.
        """
        original_df = self.table.read()
        latest_df = get_latest_writes(original_df)

        def validate_compaction(written_df: DataFrame) -> None:
            if _fingerprint(written_df) != _fingerprint(latest_df):
                raise RuntimeError(
                    f"the compacted copy of {self.table.folder.path} differs from its batches"
                )

        self.table.replace(
            latest_df.hint("rebalance", *_BATCH_KEY), before_commit=validate_compaction
        )
        return (
            _aggregate_batch_sizes(original_df, "before")
            .join(_aggregate_batch_sizes(self.table.read(), "kept"), _BATCH_KEY, "left")
            .fillna(0)
        )


def _aggregate_batch_sizes(writes: DataFrame, suffix: str) -> DataFrame:
    return writes.groupBy(*_BATCH_KEY).agg(
        F.count("*").alias(f"n_{suffix}"),
        F.sum(F.octet_length("record_value")).alias(f"bytes_{suffix}"),
    )


def _fingerprint(writes: DataFrame) -> Row:
    """Return the document count and an order-independent content checksum."""
    return writes.agg(
        F.count("*"),
        F.sum(F.xxhash64(*INDEX_KEY, "record_value").cast("decimal(38,0)")),
    ).first()
