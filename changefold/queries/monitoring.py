"""Monitoring queries for the topics and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefold.folders import new_work_path
from changefold.operators import monitoring
from changefold.operators.keyed import union_with_tag
from changefold.sources.streams import StreamSource
from changefold.sources.tables import read_table
from changefold.streaming.alerts import FeedStallJob
from changefold.streaming.watch import ChangeRatesJob


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts, offset gaps, null values and byte volume for each topic partition."""
    tables = ("transaction_records", "document_records")
    audits = {
        table: monitoring.audit_topic_offsets(read_table(spark, data_dir, table))
        for table in tables
    }
    return union_with_tag(audits, "source_table")


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, out-of-order events, malformed payloads and changes to unknown documents per collection."""
    return monitoring.audit_change_feed(read_table(spark, data_dir, "change_events"))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency from event time to delivery per collection and day."""
    return monitoring.compute_feed_freshness(
        read_table(spark, data_dir, "change_events")
    )


def approx_hot_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that account for at least 0.2 percent of change feed rows."""
    return monitoring.approx_hot_documents(read_table(spark, data_dir, "change_events"))


def stream_feed_stall_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a watched collection's feed delivered no events for more than 15 minutes."""
    feed = StreamSource.of_table(data_dir, "change_events")
    return FeedStallJob(spark, feed, new_work_path(spark, "stalls")).catch_up().result()


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates, soft deletes and deletes per collection and five-minute window."""
    feed = StreamSource.of_table(data_dir, "change_events")
    return (
        ChangeRatesJob(spark, feed, new_work_path(spark, "rates")).catch_up().result()
    )
