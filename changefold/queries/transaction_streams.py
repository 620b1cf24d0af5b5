"""Queries that run each streaming job over the transaction topic's stored backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.folders import new_work_path
from changefold.operators.keyed import lookup_join
from changefold.sources.streams import StreamSource
from changefold.sources.tables import table_path
from changefold.streaming.alerts import AlertCooldownJob
from changefold.streaming.payments import PaymentMatchJob
from changefold.streaming.totals import (
    LocationTotalsJob,
    UserSessionsJob,
    UserTotalsJob,
    WindowAverageJob,
)
from changefold.streaming.transactions import (
    ExpiringDedupJob,
    QuarantineJob,
    TransactionJob,
)


def transaction_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table's deduplicated large transactions with surcharge, location and an alert flag."""
    job = TransactionJob(
        spark, _get_topic_source(data_dir), new_work_path(spark, "transactions")
    ).catch_up()
    alert_flags = job.alerts.read().select(
        "transaction_id", F.lit(True).alias("is_alert")
    )
    return lookup_join(job.result(), alert_flags, ["transaction_id"]).fillna(
        False, subset=["is_alert"]
    )


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into decoded and rejected records in one pass; return the ``outcome`` of every record."""
    job = QuarantineJob(
        spark, _get_topic_source(data_dir), new_work_path(spark, "quarantine")
    ).catch_up()
    decoded = job.result().select(
        "partition_no", "record_offset", F.lit("decoded").alias("outcome")
    )
    return decoded.union(
        job.rejects.read().select("partition_no", "record_offset", "reason")
    )


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total and count of large transactions per user."""
    return (
        UserTotalsJob(
            spark, _get_topic_source(data_dir), new_work_path(spark, "user-totals")
        )
        .catch_up()
        .result()
    )


def stream_user_avg_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average amount of large transactions per user and five-minute window, including late records."""
    return (
        WindowAverageJob(
            spark, _get_topic_source(data_dir), new_work_path(spark, "window-averages")
        )
        .catch_up()
        .result()
    )


def stream_location_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate large transactions per location over one-hour windows that slide every 15 minutes.

    Records that arrive more than ten minutes late are dropped.
    """
    work_path = new_work_path(spark, "location-totals")
    ip_ranges_path = table_path(data_dir, "ip_ranges")
    return (
        LocationTotalsJob(
            spark, _get_topic_source(data_dir), work_path, ip_ranges_path=ip_ranges_path
        )
        .catch_up()
        .result()
    )


def stream_dedup_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic by transaction ID, retaining each ID in state for at least an hour."""
    job = ExpiringDedupJob(
        spark, _get_topic_source(data_dir), new_work_path(spark, "expiring-dedup")
    ).catch_up()
    return job.result().select(
        "partition_no",
        "record_offset",
        "record_time",
        "transaction_id",
        "user_id",
        "transaction_amount",
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's transactions, starting a new session after a gap of more than 30 minutes."""
    return (
        UserSessionsJob(
            spark, _get_topic_source(data_dir), new_work_path(spark, "sessions")
        )
        .catch_up()
        .result()
    )


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-value notifications, limited to one per user every 30 minutes, with suppressed alert counts."""
    return (
        AlertCooldownJob(
            spark, _get_topic_source(data_dir), new_work_path(spark, "cooldown")
        )
        .catch_up()
        .result()
    )


def stream_sale_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every inserted sale, matched by user and amount to any payments made in the next 15 minutes."""
    changes = StreamSource.of_table(data_dir, "change_events")
    return (
        PaymentMatchJob(
            spark,
            _get_topic_source(data_dir),
            new_work_path(spark, "payments"),
            changes=changes,
        )
        .catch_up()
        .result()
    )


def _get_topic_source(data_dir: str) -> StreamSource:
    return StreamSource.of_table(data_dir, "transaction_records")
