"""User transaction activity: approximate daily metrics and sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.functions.numbers import is_finite
from changefold.functions.sketches import distinct_sketch, merge_sketches
from changefold.functions.times import utc_date
from changefold.operators.keyed import union_by_name
from changefold.operators.temporal import compute_activity_periods, mark_gaps

_AMOUNT_QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}


def approx_active_users(transactions: DataFrame) -> DataFrame:
    """Estimate distinct users per day and over a trailing seven-day window.

    Builds one sketch per day in a single pass, then merges the daily sketches for the weekly estimates.
    """
    daily = (
        transactions.dropna(subset=["user_id", "transaction_time"])
        .groupBy(utc_date(F.col("transaction_time")).alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            distinct_sketch(F.col("user_id")).alias("users"),
        )
    )
    is_same_day = F.col("days_ago") == 0
    weekly = (
        daily.withColumn("days_ago", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("day", "days_ago").alias("activity_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("n_rows"))).alias("n_rows"),
            F.max(F.when(is_same_day, F.theta_sketch_estimate("users"))).alias(
                "daily_users"
            ),
            F.theta_sketch_estimate(merge_sketches(F.col("users"))).alias(
                "weekly_users"
            ),
        )
    )
    return weekly.dropna(subset=["n_rows"])


def approx_amount_quantiles(
    transactions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Return the daily count of finite amounts and their approximate 50th, 90th and 99th percentiles."""
    quantiles = F.percentile_approx(
        "transaction_amount", list(_AMOUNT_QUANTILES.values()), round(1 / rank_error)
    )
    daily = (
        transactions.filter(
            F.col("transaction_time").isNotNull()
            & is_finite(F.col("transaction_amount"))
        )
        .groupBy(utc_date(F.col("transaction_time")).alias("activity_date"))
        .agg(F.count("*").alias("n_transactions"), quantiles.alias("quantiles"))
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(_AMOUNT_QUANTILES)
    ]
    return daily.select("activity_date", "n_transactions", *quantile_cols)


def user_sessions(
    transactions: DataFrame, gap: timedelta, existing: DataFrame | None = None
) -> DataFrame:
    """Return the sessions that the transactions start, extend or merge. Inactivity longer than ``gap`` ends a session.

    ``existing`` holds previously computed sessions. Each result lists the start times of those merged into it in
    ``replaces``; unaffected sessions are not returned.
    """
    aggregates = [
        F.count("*").alias("n_transactions"),
        F.max("transaction_amount").alias("largest_amount"),
    ]
    valid = transactions.dropna(subset=["user_id", "transaction_time"])
    periods = compute_activity_periods(
        valid, ["user_id"], "transaction_time", gap, aggregates
    ).withColumn("is_new", F.lit(True))
    if existing is not None:
        existing_periods = existing.withColumnsRenamed(
            {"session_start": "period_start", "session_end": "period_end"}
        )
        periods = union_by_name(
            periods, existing_periods.withColumn("is_new", F.lit(False))
        )
    sessions = (
        mark_gaps(periods, ["user_id"], gap)
        .groupBy("user_id", "run_no")
        .agg(
            F.min("period_start").alias("session_start"),
            F.max("period_end").alias("session_end"),
            F.sum("n_transactions").alias("n_transactions"),
            F.max("largest_amount").alias("largest_amount"),
            F.collect_list(F.when(~F.col("is_new"), F.col("period_start"))).alias(
                "replaces"
            ),
            F.bool_or("is_new").alias("is_touched"),
        )
    )
    return sessions.filter("is_touched").drop("run_no", "is_touched")
