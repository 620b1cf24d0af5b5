"""Transaction decoding, amount filtering, surcharges, deduplication and per-user totals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.folders import keeps_only_result, materialize
from changefold.functions.documents import has_value, get_source_names, extract_fields
from changefold.functions.numbers import is_finite
from changefold.operators.history import field_readings_with_owner
from changefold.operators.keyed import dedup_by_key
from changefold.operators.records import decode_json, with_record_document
from changefold.operators.temporal import as_of_join
from changefold.schema import (
    ARRIVAL_ORDER,
    TRANSACTION_COLUMNS,
    TRANSACTION_FIELDS,
    USERS,
)

# Exclusive amount thresholds for large transactions and high-value alerts.
LARGE_AMOUNT = 1000.0
ALERT_AMOUNT = 10000.0
SURCHARGE_FACTOR = 1.1


def decode_transactions(records: DataFrame) -> DataFrame:
    """Decode each topic record into a typed transaction, keeping the arrival order columns."""
    return decode_json(records, TRANSACTION_FIELDS).select(
        *ARRIVAL_ORDER, *TRANSACTION_COLUMNS
    )


def validate_transaction_records(records: DataFrame) -> DataFrame:
    """Decode records and add a rejection ``reason``, which is null for valid records.

    Missing, null and extra fields are allowed; an amount or timestamp that is present but unparseable is not.
    Only rejected records keep their raw value.
    """
    document = F.col("document")
    reason = (
        F.when(F.coalesce(F.octet_length("record_value"), F.lit(0)) == 0, "empty")
        .when(document.isNull(), "not_object")
        .when(
            has_value(document["transactionAmount"])
            & F.col("transaction_amount").isNull(),
            "bad_amount",
        )
        .when(
            has_value(document["timestamp"]) & F.col("transaction_time").isNull(),
            "bad_timestamp",
        )
    )
    parsed_df = with_record_document(records, only=get_source_names(TRANSACTION_FIELDS))
    decoded_df = parsed_df.select("*", *extract_fields(document, TRANSACTION_FIELDS))
    raw_value = F.when(F.col("reason").isNotNull(), F.col("record_value"))
    return (
        decoded_df.withColumn("reason", reason)
        .withColumn("record_value", raw_value)
        .drop("document")
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the decoded transactions that passed validation."""
    return validated_df.filter(F.col("reason").isNull()).select(
        *ARRIVAL_ORDER, *TRANSACTION_COLUMNS
    )


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the raw records that failed validation, with their rejection ``reason``."""
    return validated_df.filter(F.col("reason").isNotNull()).drop(*TRANSACTION_COLUMNS)


def filter_amount(
    transactions: DataFrame, threshold: float = LARGE_AMOUNT
) -> DataFrame:
    """Return transactions with a finite amount strictly above the threshold."""
    amount = F.col("transaction_amount")
    return transactions.filter((amount > threshold) & is_finite(amount))


def add_surcharge(
    transactions: DataFrame, factor: float = SURCHARGE_FACTOR
) -> DataFrame:
    """Add ``adjusted_amount``, the amount multiplied by ``factor`` without rounding."""
    return transactions.withColumn(
        "adjusted_amount", F.col("transaction_amount") * factor
    )


def alert_high_value(
    transactions: DataFrame, threshold: float = ALERT_AMOUNT
) -> DataFrame:
    """Return transactions whose amount before surcharge exceeds the alert threshold."""
    return filter_amount(transactions, threshold)


def dedup_by_storage_order(transactions: DataFrame) -> DataFrame:
    """Deduplicate by transaction ID, keeping the first record stored. Null IDs are treated as one key."""
    return dedup_by_key(transactions, ["transaction_id"], ["doc_id"])


def dedup_by_arrival_order(transactions: DataFrame) -> DataFrame:
    """Deduplicate by transaction ID, keeping the first record to arrive. Null IDs are treated as one key."""
    return dedup_by_key(transactions, ["transaction_id"], ARRIVAL_ORDER)


def dedup_with_conflicts(transactions: DataFrame) -> DataFrame:
    """Deduplicate like ``dedup_by_storage_order``, adding ``n_copies`` and ``has_conflict`` (any value differs)."""
    value_cols = [
        column for column in TRANSACTION_COLUMNS if column != "transaction_id"
    ]
    deduped_df = transactions.groupBy("transaction_id").agg(
        F.min(F.struct("doc_id", *value_cols)).alias("first"),
        F.count("*").alias("n_copies"),
        (F.min(F.struct(*value_cols)) != F.max(F.struct(*value_cols))).alias(
            "has_conflict"
        ),
    )
    return deduped_df.select("transaction_id", "first.*", "n_copies", "has_conflict")


def user_totals(transactions: DataFrame) -> DataFrame:
    """Sum the raw amounts and count the transactions with a non-null ID for each user."""
    return transactions.groupBy("user_id").agg(
        F.sum("transaction_amount").alias("total_transaction_amount"),
        F.count("transaction_id").alias("transaction_count"),
    )


def compute_user_avg_by_timestamp(transactions: DataFrame) -> DataFrame:
    """Compute the average amount per user and exact timestamp."""
    avg_amount = F.avg("transaction_amount").alias("avg_transaction_amount")
    return transactions.groupBy("user_id", "transaction_time").agg(avg_amount)


def compute_user_avg_by_window(
    transactions: DataFrame, window_duration: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute the average amount and count per user and epoch-aligned tumbling window of transaction time."""
    window = F.window("transaction_time", f"{window_duration.total_seconds()} seconds")
    averages_df = transactions.groupBy("user_id", window).agg(
        F.avg("transaction_amount").alias("avg_transaction_amount"),
        F.count("*").alias("n_transactions"),
    )
    bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
    return averages_df.select(
        "user_id", *bounds, "avg_transaction_amount", "n_transactions"
    )


def compute_location_sliding_totals(
    transactions: DataFrame, window_duration: timedelta, slide_duration: timedelta
) -> DataFrame:
    """Compute the count and total amount per ``location`` and sliding window of transaction time."""
    window = F.window(
        "transaction_time",
        f"{window_duration.total_seconds()} seconds",
        f"{slide_duration.total_seconds()} seconds",
    )
    totals_df = transactions.groupBy("location", window).agg(
        F.count("*").alias("n_transactions"),
        F.sum("transaction_amount").alias("total_amount"),
    )
    return totals_df.select(
        "location",
        F.col("window.start").alias("window_start"),
        "n_transactions",
        "total_amount",
    )


@keeps_only_result
def attach_balances(transactions: DataFrame, user_changes: DataFrame) -> DataFrame:
    """Add ``balance`` and ``balance_seq`` from the user change feed, as of each transaction's time."""
    (balance_field,) = USERS.pick("account_balance")
    readings_df = materialize(field_readings_with_owner(user_changes, balance_field))
    joined_df = as_of_join(
        materialize(transactions),
        readings_df,
        "user_id",
        "transaction_time",
        "event_time",
        "seq",
    )
    return joined_df.select(
        *transactions.columns,
        F.col("reading.account_balance").alias("balance"),
        F.col("reading.seq").alias("balance_seq"),
    )
