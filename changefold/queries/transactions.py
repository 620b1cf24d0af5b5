"""Batch queries on stored transactions and on the transaction topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.batch import transactions as jobs
from changefold.folders import new_work_path
from changefold.operators import activity, enrich, transactions
from changefold.queries.common import read_stored_amounts, read_user_changes
from changefold.schema import TRANSACTION_COLUMNS
from changefold.sinks import serving
from changefold.sinks.tables import BatchTable
from changefold.sources.tables import read_table


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each transaction topic record into five typed fields, using null for unparseable values."""
    return transactions.decode_transactions(
        read_table(spark, data_dir, "transaction_records")
    )


def filter_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored transactions with an amount above 1,000, including duplicates."""
    return transactions.filter_amount(read_table(spark, data_dir, "transaction_docs"))


def add_surcharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate large stored transactions and add a ten percent surcharge."""
    return transactions.add_surcharge(
        _dedup_large_stored_transactions(
            read_table(spark, data_dir, "transaction_docs")
        )
    )


def alert_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated stored transactions with an amount above 10,000."""
    return transactions.alert_high_value(
        _dedup_large_stored_transactions(
            read_table(spark, data_dir, "transaction_docs")
        )
    )


def sink_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write high-value transactions from the topic backlog to an alert table and read it back."""
    alerts = BatchTable(spark, new_work_path(spark, "alerts"))
    serving.sink_alerts(
        _read_large_topic_transactions(spark, data_dir).select(*TRANSACTION_COLUMNS),
        alerts,
        batch_id=0,
    )
    return alerts.read()


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by transaction ID, keeping the first stored row with an occurrence count and a conflict flag."""
    return transactions.dedup_with_conflicts(
        read_table(spark, data_dir, "transaction_docs")
    )


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount and count of large transactions per user."""
    return transactions.user_totals(
        _dedup_large_stored_transactions(
            read_stored_amounts(spark, data_dir, "user_id")
        )
    )


def user_avg_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average amount of large transactions per user and exact timestamp."""
    return transactions.compute_user_avg_by_timestamp(
        _dedup_large_stored_transactions(
            read_stored_amounts(spark, data_dir, "user_id", "transaction_time")
        )
    )


def user_avg_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average amount of large stored transactions per user and five-minute window."""
    return transactions.compute_user_avg_by_window(
        _dedup_large_stored_transactions(
            read_stored_amounts(spark, data_dir, "user_id", "transaction_time")
        )
    )


def enrich_ip_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each stored transaction's location using the narrowest range that contains its IP address."""
    return enrich.enrich_ip_range(
        _read_ip_addresses(spark, data_dir), read_table(spark, data_dir, "ip_ranges")
    )


def enrich_location_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich stored transactions with no lookup configured, so every location defaults to unknown."""
    return enrich.enrich_location_udf(_read_ip_addresses(spark, data_dir))


def enrich_location_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich stored transactions using a Python location lookup that maps the first two IP octets to a zone."""

    def lookup_zone(address: str) -> str | None:
        octets = address.split(".")
        return f"Zone {octets[0]}.{octets[1]}" if len(octets) == 4 else None

    return enrich.enrich_location_udf(_read_ip_addresses(spark, data_dir), lookup_zone)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into decoded and quarantine tables; return rejected records with reason and hex payload."""
    work_path = new_work_path(spark, "quarantine")
    quarantine_table = BatchTable(spark, f"{work_path}/rejects")
    records = read_table(spark, data_dir, "transaction_records")
    jobs.quarantine_bad_records(
        records, BatchTable(spark, f"{work_path}/decoded"), quarantine_table
    )
    return quarantine_table.read().select(
        "partition_no",
        "record_offset",
        "reason",
        F.hex("record_value").alias("raw_hex"),
    )


def transaction_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the serving table from stored transactions, merge in new ones from the topic and return the result."""
    table = BatchTable(spark, new_work_path(spark, "serving"))
    jobs.backfill_transactions(table, read_table(spark, data_dir, "transaction_docs"))
    jobs.merge_topic_transactions(
        table, read_table(spark, data_dir, "transaction_records")
    )
    return table.read()


def transactions_with_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each large transaction from the topic to its user's account balance as of the transaction time."""
    columns = ["transaction_id", "user_id", "transaction_time", "transaction_amount"]
    return transactions.attach_balances(
        _read_large_topic_transactions(spark, data_dir).select(*columns),
        read_user_changes(spark, data_dir),
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct transacting users per day and per trailing week."""
    return activity.approx_active_users(read_table(spark, data_dir, "transaction_docs"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of transaction amounts for tuning the filter and alert thresholds."""
    deduplicated = transactions.dedup_by_storage_order(
        read_stored_amounts(spark, data_dir, "transaction_time")
    )
    return activity.approx_amount_quantiles(deduplicated)


def _dedup_large_stored_transactions(stored_transactions: DataFrame) -> DataFrame:
    return transactions.dedup_by_storage_order(
        transactions.filter_amount(stored_transactions)
    )


def _read_large_topic_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.dedup_by_arrival_order(
        transactions.filter_amount(decode_json(spark, data_dir))
    )


def _read_ip_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_docs").select(
        "doc_id", "ip_address"
    )
