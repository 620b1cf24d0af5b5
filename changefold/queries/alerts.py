"""Queries that generate alerts and find connections between flagged users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.folders import new_work_path
from changefold.functions.times import utc_date
from changefold.operators import addresses, alerts
from changefold.operators.transactions import dedup_by_storage_order
from changefold.queries.common import (
    read_live_positions,
    read_live_sales,
    read_stored_amounts,
    read_user_changes,
)
from changefold.schema import USERS
from changefold.sources.streams import StreamSource
from changefold.sources.tables import read_table, table_path
from changefold.streaming.alerts import (
    PriceChangeAlertJob,
    SavedFilterAlertJob,
    TrendAlertJob,
)


def alert_significant_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that change a user document's account balance by more than 50%."""
    (balance_field,) = USERS.pick("account_balance")
    return alerts.alert_significant_change(
        read_user_changes(spark, data_dir), balance_field, ratio=0.5, keys=["doc_id"]
    ).select(
        "seq",
        "doc_id",
        "event_time",
        F.col("previous.seq").alias("previous_seq"),
        F.col("previous.account_balance").alias("old_balance"),
        F.col("account_balance").alias("new_balance"),
    )


def alert_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a store's revenue deviates by more than 50% from its mean over the previous seven days."""
    return _format_daily_alerts(
        alerts.alert_trend(
            read_live_sales(spark, data_dir), "store_location", "sale_date", "amount"
        )
    )


def stream_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue alerts from the change feed, maintained as sales are changed or deleted."""
    source = StreamSource.of_table(data_dir, "change_events")
    return _format_daily_alerts(
        TrendAlertJob(spark, source, new_work_path(spark, "trend-alerts"))
        .catch_up()
        .result()
    )


def alert_transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that bring a user's transaction count to five or more in a ten-minute window."""
    transactions_df = read_stored_amounts(
        spark, data_dir, "user_id", "transaction_time"
    )
    return alerts.alert_transaction_velocity(dedup_by_storage_order(transactions_df))


def alert_unusual_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose amount is a high outlier for that user."""
    return alerts.alert_unusual_amount(
        dedup_by_storage_order(read_stored_amounts(spark, data_dir, "user_id"))
    )


def alert_location_jump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions over 500 km from the user's previous position that imply a speed above 1,000 km/h."""
    return alerts.alert_location_jump(read_live_positions(spark, data_dir))


def shared_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components by shared IP address, so that their alerts can be correlated."""
    return addresses.group_users_by_shared_address(
        read_table(spark, data_dir, "transaction_docs")
    )


def alert_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's hop count, via shared IP addresses, to the nearest user with a high-value transaction."""
    return addresses.exposure_hops(read_table(spark, data_dir, "transaction_docs"))


def stream_price_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document versions on the sales topic whose price changed by more than 50% from the previous version."""
    source = StreamSource.of_table(data_dir, "document_records")
    return (
        PriceChangeAlertJob(spark, source, new_work_path(spark, "price-alerts"))
        .catch_up()
        .result()
    )


def stream_saved_filter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches between inserted documents and saved dashboard filters."""
    source = StreamSource.of_table(data_dir, "change_events")
    filters_path = table_path(data_dir, "filter_rules")
    job = SavedFilterAlertJob(
        spark, source, new_work_path(spark, "filter-alerts"), filters_path=filters_path
    )
    return job.catch_up().result()


def _format_daily_alerts(trend_alerts: DataFrame) -> DataFrame:
    sale_day = utc_date(F.col("bucket_start")).alias("sale_day")
    return trend_alerts.select(
        "store_location",
        sale_day,
        F.col("total").alias("revenue"),
        "baseline",
        "direction",
    )
