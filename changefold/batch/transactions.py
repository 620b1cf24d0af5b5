"""Batch jobs for the transaction topic: quarantine bad records and backfill the serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.folders import cached
from changefold.operators.keyed import lookup_join
from changefold.operators.transactions import (
    LARGE_AMOUNT,
    add_surcharge,
    decode_transactions,
    filter_amount,
    dedup_by_arrival_order,
    dedup_by_storage_order,
    get_valid_records,
    get_rejected_records,
    validate_transaction_records,
)
from changefold.schema import TRANSACTION_COLUMNS
from changefold.sinks.tables import BatchTable


def quarantine_bad_records(
    records: DataFrame, decoded_table: BatchTable, quarantine_table: BatchTable
) -> None:
    """Split topic records into a decoded table and a quarantine table that keeps the raw bytes and ``reason``.

    Raises ``RuntimeError`` if the row counts read back from the two tables do not add up to the input count.
    """
    with cached(validate_transaction_records(records)) as validated_df:
        decoded_table.replace(get_valid_records(validated_df))
        quarantine_table.replace(get_rejected_records(validated_df))
    n_records = records.count()
    n_decoded = decoded_table.read().count()
    n_rejected = quarantine_table.read().count()
    if n_decoded + n_rejected != n_records:
        raise RuntimeError(
            f"{n_decoded} decoded and {n_rejected} rejected rows do not add up to {n_records} records"
        )


def backfill_transactions(
    serving_table: BatchTable, stored_df: DataFrame, threshold: float = LARGE_AMOUNT
) -> None:
    """Initialize the serving table with deduplicated large transactions from storage, unless it already exists."""
    if not serving_table.exists():
        serving_table.append(
            _to_serving_rows(
                dedup_by_storage_order(filter_amount(stored_df, threshold)), "stored"
            )
        )


def merge_topic_transactions(
    serving_table: BatchTable, records: DataFrame, threshold: float = LARGE_AMOUNT
) -> None:
    """Insert large topic transactions whose IDs are not in the serving table. Existing rows are never updated."""
    incoming_df = dedup_by_arrival_order(
        filter_amount(decode_transactions(records), threshold)
    )
    new_df = lookup_join(
        incoming_df,
        serving_table.read().select("transaction_id"),
        ["transaction_id"],
        "left_anti",
    )
    serving_table.append(_to_serving_rows(new_df, "topic"))


def _to_serving_rows(transactions: DataFrame, origin: str) -> DataFrame:
    return add_surcharge(transactions.select(*TRANSACTION_COLUMNS)).withColumn(
        "origin", F.lit(origin)
    )
