"""Per-user reports over profiles, positions and sales. A ``user_id`` may have any number of each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.functions.documents import (
    Field,
    as_identifier,
    as_number,
    get_source_names,
    extract_fields,
)
from changefold.functions.numbers import floor_to
from changefold.operators.collections import filter_live, is_live
from changefold.operators.keyed import union_with_tag
from changefold.operators.records import parse_documents_with_id, parse_record_documents
from changefold.operators.sales import sales_aggregates
from changefold.schema import ARRIVAL_ORDER, USERS

_CHART_POINT_FIELDS = (
    Field(
        "label",
        "userId",
        lambda user_id: F.concat(F.lit("User "), as_identifier(user_id)),
    ),
    Field("score", "score", as_number),
)


def build_user_summary(
    users: DataFrame, positions: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return the latest profile, latest ``country`` and sales totals for each user with a live profile.

    Each collection is reduced to one row per user before joining to avoid fan-out.
    """
    profiles_df = _get_latest_live_per_user(
        users, F.col("doc_id").alias("profile_doc_id"), "score", "account_balance"
    )
    countries_df = _get_latest_live_per_user(positions, "country")
    sales_totals_df = filter_live(sales).groupBy("user_id").agg(*sales_aggregates())
    summary_df = profiles_df.join(countries_df, "user_id", "left").join(
        sales_totals_df, "user_id", "left"
    )
    return summary_df.fillna(0, subset=["n_sales", "revenue"])


def find_users_without_live_profile(
    users: DataFrame, positions: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return users with live sales or positions whose profile is ``missing`` or ``not_live``."""
    sources = {
        "profile": users,
        "position": filter_live(positions),
        "sale": filter_live(sales),
    }
    tagged_df = union_with_tag(sources, "kind")
    kind = F.col("kind")
    user_stats_df = (
        tagged_df.dropna(subset=["user_id"])
        .groupBy("user_id")
        .agg(
            F.bool_or(F.when(kind == "profile", is_live())).alias("profile_is_live"),
            F.count_if(kind == "sale").alias("n_sales"),
            F.count_if(kind == "position").alias("n_positions"),
            F.max(F.when(kind != "profile", F.col("doc_time"))).alias("last_seen"),
        )
    )
    status = F.when(F.col("profile_is_live").isNull(), "missing").when(
        ~F.col("profile_is_live"), "not_live"
    )
    orphans_df = user_stats_df.filter(
        status.isNotNull() & (F.col("n_sales") + F.col("n_positions") > 0)
    )
    return orphans_df.select(
        "user_id", status.alias("status"), "n_sales", "n_positions", "last_seen"
    )


def compute_score_distribution(users: DataFrame) -> DataFrame:
    """Compute a histogram of current user scores in bands of ten for each ten-year age band."""
    scores_df = _get_latest_live_per_user(users, "score", "age").filter(
        F.col("score").between(0, 100)
    )
    age_band = floor_to(F.col("age"), 10).alias("age_band")
    score_band = (
        F.least(floor_to(F.floor("score"), 10), F.lit(90))
        .cast("int")
        .alias("score_band")
    )
    histogram_df = scores_df.groupBy(age_band, score_band).agg(
        F.count("*").alias("n_users")
    )
    return histogram_df.withColumn(
        "band_share",
        F.col("n_users") / F.sum("n_users").over(Window.partitionBy("age_band")),
    )


def score_series(records: DataFrame) -> DataFrame:
    """Extract one chart point (``label``, ``score``) per user document on a topic, without deduplication."""
    documents_df = parse_record_documents(
        records, only=get_source_names(_CHART_POINT_FIELDS)
    )
    point_cols = extract_fields(F.col("document"), _CHART_POINT_FIELDS)
    return documents_df.select(
        "partition_no", "record_offset", "record_time", *point_cols
    )


def extract_score_versions(records: DataFrame) -> DataFrame:
    """Extract a chart point for each version of a user document, with its ``doc_id`` and ``is_deleted``."""
    versions_df = parse_documents_with_id(
        records, [*_CHART_POINT_FIELDS, *USERS.pick("is_deleted")]
    )
    return versions_df.select("doc_id", *ARRIVAL_ORDER, "label", "score", "is_deleted")


def _get_latest_live_per_user(
    documents: DataFrame, *columns: str | Column
) -> DataFrame:
    """Select columns from each user's latest live document by ``doc_time`` (nulls oldest), then ``doc_id``."""
    latest = F.max_by(F.struct(*columns), F.struct("doc_time", "doc_id")).alias(
        "latest"
    )
    live_df = filter_live(documents).dropna(subset=["user_id"])
    return live_df.groupBy("user_id").agg(latest).select("user_id", "latest.*")
