"""Queries that train and apply models."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from changefold.models.activity import score_activity
from changefold.models.anomalies import detect_change_anomalies
from changefold.models.segments import segment_users
from changefold.models.volume import forecast_change_volume
from changefold.operators.collections import filter_live, typed_users
from changefold.schema import COLLECTION_NAMES, DATABASE, USERS
from changefold.sources.streams import select_namespace
from changefold.sources.tables import read_table


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster live users into four segments by their numeric profile fields, for use as a dashboard dimension."""
    return segment_users(
        typed_users(filter_live(read_table(spark, data_dir, USERS.table)))
    )


def user_activity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each profile with the predicted probability that the user is active."""
    return score_activity(read_table(spark, data_dir, USERS.table))


def change_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 1, tzinfo=UTC),
    training_days: int = 12,
) -> DataFrame:
    """Forecast hourly change counts per collection for the two days after the training period."""
    changes_df = select_namespace(
        read_table(spark, data_dir, "change_events"), DATABASE
    )
    return forecast_change_volume(changes_df, COLLECTION_NAMES, start, training_days)


def change_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates whose fields, value deltas or timing are anomalous for their collection, with the reasons."""
    return detect_change_anomalies(read_table(spark, data_dir, "change_events"))
